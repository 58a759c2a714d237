"""Approximate aggregates using fixed-size sketches, where exact ones would shuffle every sale."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import join_null_safe
from tallystar.plans.facts import priced
from tallystar.plans.store import filter_dated_sales
from tallystar.schemas import EXACT_AMOUNT
from tallystar.sources.scratch import materialized

REACH_SKETCHES_SCHEMA = {"product_name": "string", "customers": "binary", "year": "int"}

# 2^14 registers give a standard error under 1%.
_REACH_REGISTER_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 5_000
_DOUBLE_PRECISION_LIMIT = 1e9
# The count error is at most 3.5 / _MAX_TRACKED_KEYS of the total row count.
_MAX_TRACKED_KEYS = 10_000
_SKETCH_MERGE_GROUPS = 256


def reach_sketches(sales: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct customer names per product name and year."""
    # Hash the names first, because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(
        F.xxhash64("customer_name"), _REACH_REGISTER_BITS
    )
    valid_sales = filter_dated_sales(sales).dropna(
        subset=["product_name", "customer_name"]
    )
    return valid_sales.groupBy("product_name", "year").agg(
        customer_sketch.alias("customers")
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per product and year; rows with a null year cover all years."""
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
        "customer_count"
    )
    grouping_sets = [["product_name", "year"], ["product_name"]]
    return sketches.groupingSets(grouping_sets, "product_name", "year").agg(
        customer_count
    )


def sale_amount_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale amounts per country and year.

    Each result is an actual sale amount, with a rank error of at most 0.02%. The sketch uses
    doubles. Sales are rescanned to recover the exact amount only when an estimate is too large for
    a double to preserve six decimal places.
    """
    group_keys = ["country", "year"]
    amounts = (
        priced(filter_dated_sales(sales), products)
        .where(F.col("amount").isNotNull())
        .select(*group_keys, "amount", F.col("amount").cast("double").alias("nearest"))
    )
    approx_quantiles = F.percentile_approx(
        "nearest", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = materialized(
        amounts.groupBy(*group_keys)
        .agg(F.count("*").alias("sale_count"), approx_quantiles.alias("estimates"))
        .select(
            *group_keys,
            "sale_count",
            F.posexplode("estimates").alias("quantile", "nearest"),
        )
    )
    quantile_columns = (
        F.min(F.when(F.col("quantile") == index, F.col("amount")))
        .cast(EXACT_AMOUNT)
        .alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    is_lossless = F.abs("nearest") < _DOUBLE_PRECISION_LIMIT
    lossless_amounts = estimates.where(is_lossless).withColumn(
        "amount", F.col("nearest").cast(EXACT_AMOUNT)
    )
    recovered_amounts = join_null_safe(
        amounts, estimates.where(~is_lossless), [*group_keys, "nearest"]
    )
    return (
        lossless_amounts.unionByName(recovered_amounts)
        .groupBy(*group_keys, "sale_count")
        .agg(*quantile_columns)
    )


def heavy_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each column's heavy hitters (at least ``min_share`` of rows) with estimated counts.

    The threshold is lowered by 10% so that sketch error cannot exclude a qualifying value.
    All columns share a single scan, and the per-task sketches are merged in two stages.
    """
    threshold = 0.9 * min_share
    unpivoted = df.select(
        F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS)).alias("merger"),
        *(F.col(name).cast("string") for name in columns),
    ).unpivot("merger", list(columns), "column_name", "value")
    # Request one extra item, because null can also appear in the top k.
    top_k = math.ceil(1 / threshold) + 1
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS})"
    return (
        unpivoted.groupBy("column_name", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_KEYS})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_estimate({merged_sketch_sql}, {top_k})").alias(
                "leaders"
            ),
            F.sum("total").alias("total"),
        )
        .select(
            "column_name", "total", F.inline("leaders").alias("key_value", "sale_count")
        )
        .where(
            F.col("key_value").isNotNull()
            & (F.col("sale_count") >= threshold * F.col("total"))
        )
        .drop("total")
    )
