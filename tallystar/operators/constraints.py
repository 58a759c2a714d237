"""Checks that report constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_violations(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count ``checked_rows`` and ``violations`` in a single pass, with one row per ``rule``."""
    counts = df.agg(
        F.count("*").alias("checked_rows"),
        *(
            F.count_if(condition).alias(rule)
            for rule, condition in violation_conditions.items()
        ),
    )
    per_rule = counts.unpivot(
        "checked_rows", list(violation_conditions), "rule", "violations"
    )
    return per_rule.select("rule", "checked_rows", "violations")


def find_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return each duplicated non-null ``key_value`` with its ``row_count``."""
    return _count_per_key(df.where(key.isNotNull()), key).where(F.col("row_count") > 1)


def count_null_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return the ``row_count`` of null keys with a null ``key_value``; empty if there are none."""
    return _count_per_key(df.where(key.isNull()), key)


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, key: str, *measures: Column
) -> DataFrame:
    """Return each non-null ``key`` missing from ``parents`` as ``orphan_value``, with ``measures``.

    Child rows are aggregated by key before the join to avoid skew.
    """
    child_keys = children.where(F.col(key).isNotNull()).groupBy(key).agg(*measures)
    unmatched = child_keys.join(parents.select(key), key, "left_anti")
    return unmatched.select(
        F.col(key).cast("string").alias("orphan_value"), *child_keys.columns[1:]
    )


def _count_per_key(df: DataFrame, key: Column) -> DataFrame:
    counts = df.groupBy(key.alias("key_value")).agg(F.count("*").alias("row_count"))
    return counts.withColumn("key_value", F.col("key_value").cast("string"))
