"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallystar.sources.scratch import materialized

MAX_BROADCAST_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and let Spark clean up its shuffle files.

    A multi-step job then only needs enough shuffle space for its largest step, and losing an
    executor only requires recomputing the current step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialized(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Estimate the size of a materialized, flat DataFrame and add a broadcast hint if it is small."""
    variable_width_columns = [
        name for name, dtype in side.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in variable_width_columns),
        F.lit(8 * len(side.dtypes)),
    )
    total_bytes = side.agg(F.sum(row_bytes + 16)).collect()[0][0] or 0
    return F.broadcast(side) if total_bytes <= MAX_BROADCAST_BYTES else side


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, selected by a hash of ``keys``."""
    hash_fraction = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *keys), 11) / 2.0**53
    )
    # Prefilter so that the single task computing the final top-k receives few rows.
    candidates = df.where(hash_fraction * df.count() < 2 * size + 100)
    return candidates.orderBy(hash_fraction, *keys).limit(size)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(column: str = "text") -> Column:
    """Make a text column safe to decode in Python: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def apply_text_udf(func: Callable[[str], Any], return_type: str) -> Column:
    """Apply ``func`` to each row's ``text`` using an Arrow UDF."""
    data_type = DataType.fromDDL(return_type)

    @F.arrow_udf(data_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(text.as_py()) for text in texts], to_arrow_type(data_type)
        )

    return apply(text_or_empty())
