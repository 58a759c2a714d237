"""Shared model training utilities."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.sources.scratch import checkpointed

SEED = 1

_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 250_000


def repartition_deterministically(df: DataFrame, *keys: str) -> tuple[DataFrame, int]:
    """Repartition and sort deterministically by a unique key. Return the result and its row count.

    A seed only makes training reproducible if every run also sees the same rows in the same order,
    regardless of cluster size or input file layout.
    """
    df = checkpointed(df)
    row_count = df.count()
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    return (
        checkpointed(df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)),
        row_count,
    )


def has_distinct_features(df: DataFrame) -> bool:
    """Return whether any two rows have different ``features``; MLlib's k-means fails otherwise."""
    feature_hash = F.xxhash64("features")
    return bool(df.agg(F.min(feature_hash) < F.max(feature_hash)).collect()[0][0])
