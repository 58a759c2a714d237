"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 16


def exact_median(
    histogram: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact lower median of ``value_col`` per non-null ``key``, as ``output_col``.

    ``histogram`` has a ``count`` for each key and value; the values are integers of about 32 bits.
    Spark's ``median`` would buffer a group's distinct values in memory. Here a first pass finds the
    block of 65,536 consecutive values that contains the median, and a second searches only that
    block, so both window partitions stay bounded as the data grows.
    """
    blocked = histogram.withColumn(
        "_block", F.shiftright(F.col(value_col).cast("bigint"), _BLOCK_BITS)
    )
    window = Window.partitionBy(key)
    median_rank = F.shiftright(F.sum("count").over(window) + 1, 1)
    count_before_block = F.sum("count").over(window.orderBy("_block")) - F.col("count")
    median_blocks = (
        blocked.groupBy(key, "_block")
        .agg(F.sum("count").alias("count"))
        .withColumn("_position", median_rank - count_before_block)
        .where(F.col("_position").between(1, F.col("count")))
        .drop("count")
    )
    return (
        blocked.join(median_blocks, [key, "_block"])
        .withColumn("_so_far", F.sum("count").over(window.orderBy(value_col)))
        .where(F.col("_so_far") >= F.col("_position"))
        .groupBy(key)
        .agg(F.min(value_col).alias(output_col))
    )
