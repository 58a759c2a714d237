"""The properties of physical plans that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallystar.plans import facts, records, store
from tallystar.queries import checks, customers, models, products, reps
from tallystar.sources.dataset import Dataset
from tests.support import get_executed_plan


@pytest.fixture
def large(spark):
    """A session that plans as if no table were small enough to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def find_sales_scan(plan):
    (scan,) = [line for line in plan.splitlines() if "stored_sales" in line]
    return scan


def test_a_question_pushes_its_filters_into_the_scan(large, sample_dir):
    scan = find_sales_scan(
        get_executed_plan(products.product_units_in_country(large, sample_dir))
    )
    assert "EqualTo(product_name,Quorvexanil)" in scan
    assert "EqualTo(country,Brazil)" in scan
    assert "GreaterThanOrEqual(sale_date,2022-01-01)" in scan
    assert "customer_name" not in scan


@pytest.mark.parametrize(
    "query",
    [
        customers.frequent_product_sets,
        checks.customer_name_clusters,
        models.recommend_products,
    ],
    ids=lambda query: query.__name__,
)
def test_no_step_of_a_search_for_related_rows_is_a_cross_join(large, odd_dir, query):
    history = large._jsparkSession.sharedState().statusStore()

    def plans():
        large.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = history.executionsList()
        latest = map(executions.apply, range(executions.size())[-100:])
        return {run.executionId(): run.physicalPlanDescription() for run in latest}

    earlier = plans()
    query(large, odd_dir).collect()
    own = [plan for number, plan in plans().items() if number not in earlier]
    assert len(own) > 1
    assert not re.search("Cartesian|NestedLoop", "".join(own))


def test_numbering_shuffles_whole_sales_once(large, sample_dir):
    plan = get_executed_plan(
        store.build_sales(Dataset(large, sample_dir).sales, ["sale_id"])
    )
    main_branch = plan[: plan.index("BroadcastExchange")]
    assert main_branch.count("Exchange") == 1
    assert "SinglePartition" not in plan


def test_valid_records_are_parsed_once(spark, sample_dir):
    plan = get_executed_plan(
        records.parse_valid_txns(Dataset(spark, sample_dir).txn_records)
    )
    assert plan.count("regexp_replace") == 1


def test_a_hot_customer_is_split_in_a_shuffled_join(large, sample_dir):
    # Spark's size thresholds, scaled down to the sample.
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    large.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    large.conf.set("spark.sql.shuffle.partitions", "32")
    data = Dataset(large, sample_dir)
    a_third = F.when(F.col("sale_id") % 3 == 0, "Hot").otherwise(F.col("customer_name"))
    sales = data.sales.withColumn("customer_name", a_third)
    wide = facts.build_wide_sales(sales, data.products, data.customers, data.reps)
    assert wide.toArrow().num_rows == sales.count()
    assert "(skew=true) [customer_name" in get_executed_plan(wide)
