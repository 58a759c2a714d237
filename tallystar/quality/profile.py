"""Column profiling, for validating loads that are too large to inspect manually."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from tallystar.operators.unions import stack_labelled
from tallystar.session import temporary_settings

# Keep input splits small: a task holds every distinct value it scans in memory, where an id that
# takes three bytes on disk takes about a hundred.
_MAX_SPLIT_BYTES = 8 * 2**20


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, distinct count, top value frequency and range of every column.

    All counts are exact. Each table is scanned once and values are partially aggregated before the
    shuffle, so skewed columns add no cost. The profile is computed eagerly. Larger tables increase
    the number of tasks rather than their size.
    """
    fields = [field for df in tables.values() for field in df.schema]
    table_names = F.lit([name for name, df in tables.items() for _ in df.schema])
    values = stack_labelled(
        "table_name", {name: _unpivot_values(df) for name, df in tables.items()}
    )
    # Index columns across all tables to keep table and column names out of the grouping key.
    column_index = (
        F.array_position(table_names, F.col("table_name")) - 1 + F.col("place")
    )
    by_value = values.groupBy(column_index.alias("column_no"), "whole", "text")
    summary = _summarize(by_value.agg(F.sum("rows").alias("rows")), fields)
    profile = summary.select(
        F.get(table_names, "column_no").alias("table_name"),
        F.get(F.lit([field.name for field in fields]), "column_no").alias(
            "column_name"
        ),
        *summary.columns[1:],
    )
    return _compute_with_small_splits(profile, scanned=values)


def _unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count row per column so empty tables appear."""
    cell_array = F.array(
        *(_encode_cell(index, field) for index, field in enumerate(df.schema))
    )
    cells = df.select(F.inline(cell_array), F.lit(1).alias("rows"))
    placeholders = df.sparkSession.range(0, len(df.columns), numPartitions=1).toDF(
        "place"
    )
    return cells.unionByName(
        placeholders.withColumn("rows", F.lit(0)), allowMissingColumns=True
    )


def _encode_cell(column_index: int, field: StructField) -> Column:
    """Encode a cell as a struct, with integers and dates in ``whole`` and the rest in ``text``."""
    value = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, DateType):
        value = F.unix_date(value)
    elif isinstance(data_type, FractionalType):
        # Adding 0 normalizes -0.0 to 0.0. Floats are widened first because their string form would
        # parse back as a different double.
        value = (
            value.cast("double") if isinstance(data_type, FloatType) else value
        ) + 0
    is_integral = isinstance(data_type, (IntegralType, DateType))
    return F.struct(
        F.lit(column_index).alias("place"),
        (value if is_integral else F.lit(None)).cast("bigint").alias("whole"),
        (F.lit(None) if is_integral else value).cast("string").alias("text"),
    )


def _summarize(value_counts: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Aggregate the per-value counts in ``rows`` into one row of statistics per column."""

    def value_if_type(data_type: type, value_column: str) -> Column:
        indices = [
            i for i, field in enumerate(fields) if isinstance(field.dataType, data_type)
        ]
        return F.when(F.col("column_no").isin(indices), F.col(value_column))

    fractional = value_if_type(FractionalType, "text").cast("double")
    finite = F.when(F.abs(fractional) < float("inf"), fractional)
    number = F.coalesce(value_if_type(IntegralType, "whole").cast("double"), finite)
    date = F.date_from_unix_date(value_if_type(DateType, "whole").cast("int"))
    is_null = F.isnull("whole") & F.isnull("text")
    frequency = F.col("rows")
    return value_counts.groupBy("column_no").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(is_null, frequency)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(frequency)).alias("top_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.max(F.length(value_if_type(StringType, "text"))).alias("max_length"),
    )


def _compute_with_small_splits(profile: DataFrame, scanned: DataFrame) -> DataFrame:
    """Compute the profile from small splits, with as many shuffle partitions as input partitions.

    AQE coalescing is disabled because it relies on compressed size, a poor estimate of memory use.
    """
    spark = profile.sparkSession
    split_bytes = min(_MAX_SPLIT_BYTES, spark._jconf.filesMaxPartitionBytes())
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(scanned.rdd.getNumPartitions()),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with temporary_settings(spark, shuffle_settings):
            return spark.createDataFrame(profile.toArrow(), profile.schema)
