"""Column profiling is exact on edge-case values and keeps task size bounded as tables grow."""

from datetime import date

import pytest

from tallystar.quality.profile import profile_columns
from tests.support import collect_task_metrics


def test_profile_is_exact_for_edge_case_values_and_duplicate_rows(spark):
    df = spark.sql("""
        SELECT *, CAST(NULL AS STRING) AS absent FROM VALUES
            (9007199254740993, '1', DATE'0001-01-01', double('NaN'), 0.1F, 2.50, true),
            (9007199254740993, '1', DATE'0001-01-01', double('NaN'), 0.1F, 2.50, true),
            (9007199254740992, '', DATE'9999-12-31', double('-Inf'), -0.0F, -0.01, false),
            (-1, ' 1 ', NULL, 1e-300, 0.0F, NULL, true),
            (NULL, NULL, NULL, NULL, NULL, NULL, NULL)
        AS t(id, name, day, rate, share, price, flag)""")
    profile_df = profile_columns({"empty": df.select("day", "id").limit(0), "odd": df})
    assert {row[:2]: row[2:] for row in profile_df.collect()} == {
        ("empty", "day"): (0, 0, 0, 0, None, None, None, None, None),
        ("empty", "id"): (0, 0, 0, 0, None, None, None, None, None),
        ("odd", "id"): (5, 1, 3, 2, -1.0, 2.0**53, None, None, None),
        ("odd", "name"): (5, 1, 3, 2, None, None, None, None, 3),
        ("odd", "day"): (5, 2, 2, 2, None, None, date.min, date.max, None),
        ("odd", "rate"): (5, 1, 3, 2, 1e-300, 1e-300, None, None, None),
        ("odd", "share"): (5, 1, 2, 2, 0.0, 0.10000000149011612, None, None, None),
        ("odd", "price"): (5, 2, 2, 2, -0.01, 2.5, None, None, None),
        ("odd", "flag"): (5, 1, 2, 3, None, None, None, None, None),
        ("odd", "absent"): (5, 5, 0, 0, None, None, None, None, None),
    }


def test_rows_per_task_stay_bounded_as_table_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    # The open cost makes the planner treat each tiny file as roughly 4 MB.
    session.conf.set("spark.sql.files.openCostInBytes", "4m")

    def measure_max_task_rows(num_files):
        path = str(tmp_path / f"ids-{num_files}")
        session.range(0, num_files * 5_000, numPartitions=num_files).write.parquet(path)
        tables = {"ids": session.read.parquet(path)}
        log_path = tmp_path / f"log-{num_files}"
        tasks = collect_task_metrics(
            spark, log_path, lambda: profile_columns(tables).collect()
        )
        input_counts = [task["Input Metrics"]["Records Read"] for task in tasks]
        shuffle_read_counts = [
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        ]
        return max(input_counts + shuffle_read_counts)

    assert measure_max_task_rows(16) < 1.2 * measure_max_task_rows(4)


def test_profile_leaves_spark_conf_unchanged_on_failure(spark):
    original_conf = spark.conf.getAll
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('a made-up fault')) AS name"
    )
    with pytest.raises(Exception, match="made-up fault"):
        profile_columns({"failing": failing_df}).collect()
    assert spark.conf.getAll == original_conf
