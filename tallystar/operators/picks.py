"""Select one row per key based on a sort order.

These use aggregations rather than ranking windows: partial aggregation reduces each task's rows to
one per key before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the entire first row for each key, including nulls, plus any ``extra_aggs``."""
    return _select_row_per_key(F.min_by, df, key, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the entire last row for each key, including nulls, plus any ``extra_aggs``."""
    return _select_row_per_key(F.max_by, df, key, order_by, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name != key))
    agg_df = df.groupBy(key).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    return agg_df.select(key, "_row.*", *agg_df.columns[2:])
