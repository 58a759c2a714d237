"""Skew-tolerant, null-safe and as-of joins, which ``DataFrame.join`` does not offer directly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.sources.scratch import materialized


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with an aggregate that has one row per key.

    In a direct join, the final aggregation would share the join's stage, where Spark cannot split
    skewed partitions. Once materialized, the aggregate is broadcast if it is small, and is otherwise
    a plain join input that allows skew join optimization.
    """
    return df.join(materialized(summary), list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name with null-safe equality, so that null matches null."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_as_of_day(
    events: DataFrame, states: DataFrame, keys: Sequence[str], day_col: str
) -> DataFrame:
    """Join each event to its key's latest state on or before its day, or nulls if there is none.

    Both sides must already have at most one row per key and day. Rows per key are then bounded by
    the number of days, so a single window pass replaces a range join regardless of key skew.
    """
    state_cols = [name for name in states.columns if name not in (*keys, day_col)]
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        states.select(
            *keys,
            day_col,
            F.lit(False).alias("_is_event"),
            F.struct(*state_cols).alias("_state"),
        ),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*keys).orderBy(day_col, "_is_event")
    return (
        timeline.withColumn("_state", F.last("_state", ignorenulls=True).over(window))
        .where("_is_event")
        .select(*events.columns, "_state.*")
    )
