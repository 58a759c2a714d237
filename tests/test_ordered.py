import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallystar.operators.ordered import Ordered, add_unordered_row_numbers
from tests.support import assert_same_rows, make_dataframe

pytestmark = pytest.mark.usefixtures("narrow_ranges")


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    groups = ["hot"] * 8 + [None, "", 'quo"te\\', "😀", "\uffee", "rare"]
    records = [
        (rng.choice(groups), sort_key, rng.randint(-9, 9), rng.choice([None, "a", "b"]))
        for sort_key in [None, *rng.sample(range(-500, 500), 300)]
    ]
    schema = {"group": "string", "place": "int", "amount": "bigint", "note": "string"}
    return make_dataframe(spark, schema, records)


@pytest.mark.parametrize(
    ("keys", "within"),
    [(["group", "place"], []), (["group", "place"], ["group"]), (["place"], ["group"])],
    ids=["overall", "groups_lead_the_order", "groups_interleave"],
)
def test_row_numbers_and_running_sums_match_window_functions(rows, keys, within):
    window = Window.partitionBy(*within).orderBy(*keys)
    actual_df = (
        Ordered.by(rows, *keys)
        .number("n", within)
        .running_sum("sum", "amount", within)
        .rows
    )
    expected_df = rows.select(
        "*", F.row_number().over(window), F.sum("amount").over(window)
    )
    assert_same_rows(actual_df, expected_df)


def test_lag_and_lead_match_window_functions_across_a_filter(rows):
    window = Window.partitionBy("group").orderBy("place")
    partition_cols = ["group"]
    actual = (
        Ordered.by(rows, "group", "place")
        .previous("before", "note", partition_cols)
        .where(F.col("amount") > 5)
        .following("after", "note", partition_cols)
    )
    expected_df = (
        rows.withColumn("before", F.lag("note").over(window))
        .where(F.col("amount") > 5)
        .withColumn("after", F.lead("note").over(window))
    )
    assert_same_rows(actual.rows, expected_df)


@pytest.mark.parametrize(
    "key", ["id", "if(id < 20000, 7, id)"], ids=["one_group", "one_key"]
)
def test_skewed_group_is_spread_across_tasks(spark, key):
    df = spark.range(40_000).select(F.lit(2022).alias("year"), F.expr(key).alias("key"))
    numbered_df = Ordered.by(df, "year", "key").number("n", ["year"]).rows
    result_pdf = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("n")
    )
    assert result_pdf["n"].tolist() == list(range(1, 40_001))
    assert result_pdf["key"].is_monotonic_increasing
    assert result_pdf["task"].value_counts().max() < 10_000


@pytest.mark.parametrize("count", [0, 1])
def test_row_numbering_handles_empty_and_single_row_input(spark, count):
    numbered_df = Ordered.by(spark.range(count), "id").number("n").rows
    assert_same_rows(numbered_df, [(0, 1)] * count)


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(spark):
    df = spark.range(0, 1000, numPartitions=10).where(
        "id between 250 and 420 or id > 950"
    )
    numbered_df = add_unordered_row_numbers(df, "n", after=10)
    assert_same_rows(numbered_df.select("n"), zip(range(11, 11 + df.count())))
    assert_same_rows(numbered_df.select("id"), df)
