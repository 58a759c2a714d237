"""Compact the small files produced by appends."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallystar.session import UNSORTED_WRITES
from tallystar.sources.table import Table

_DATA_FILE_GLOB = "*.parquet"


def compact(table: Table, target_file_bytes: int = 512 * 2**20) -> DataFrame:
    """Rewrite partitions that have more files than their size requires.

    The original files are kept until the rewritten rows are verified against them, and the next run
    completes an interrupted one. Returns ``files_before`` and ``files_after`` per partition.

    Rows are streamed to the output files, so task memory does not grow with file size. Only tables
    with ``sort_by`` buffer a file's rows, in a sort that can spill to disk.
    """
    partition_col = table.partition_by
    partition_dirs = {
        value: table.partition(value) for value in table.prepare().partitions()
    }
    files_before = {
        value: folder.count_matching(_DATA_FILE_GLOB)
        for value, folder in partition_dirs.items()
    }
    target_file_counts = {
        value: max(1, math.ceil(folder.size_bytes() / target_file_bytes))
        for value, folder in partition_dirs.items()
    }
    fragmented = {
        value: count
        for value, count in target_file_counts.items()
        if files_before[value] > count
    }
    if fragmented:
        df = (
            table.using(UNSORTED_WRITES)
            .read()
            .where(F.col(partition_col).isin(list(fragmented)))
        )
        # Compute the source checksum during the rewrite to avoid an extra scan.
        observation = Observation()
        repartitioned_df = _repartition_by_output_file(
            df.observe(observation, *_checksum(df)), partition_col, fragmented
        )
        table.rewrite(
            repartitioned_df,
            lambda compacted_df: _verify_checksum(df, observation.get, compacted_df),
        )
    files_after = [
        folder.count_matching(_DATA_FILE_GLOB) for folder in partition_dirs.values()
    ]
    report = {
        partition_col: pa.array(partition_dirs, pa.int32()),
        "files_before": pa.array(files_before.values(), pa.int64()),
        "files_after": pa.array(files_after, pa.int64()),
    }
    return table.spark.createDataFrame(pa.table(report))


def _repartition_by_output_file(
    df: DataFrame, partition_col: str, files_per_partition: dict[int, int]
) -> DataFrame:
    """Repartition so that each output file is written by its own task."""
    row_hash = F.xxhash64(*df.columns)
    num_tasks, task_id_exprs = 0, []
    for value, num_files in files_per_partition.items():
        task_id_exprs.append(
            F.when(
                F.col(partition_col) == value,
                F.pmod(row_hash, F.lit(num_files)) + num_tasks,
            )
        )
        num_tasks += num_files
    return df.repartitionById(num_tasks, F.coalesce(*task_id_exprs).cast("int"))


def _verify_checksum(
    source_df: DataFrame, expected: dict, compacted_df: DataFrame
) -> None:
    actual = compacted_df.agg(*_checksum(compacted_df)).first().asDict()
    if actual != expected:
        # Task retries double-count observed rows, so recompute the source checksum before failing.
        expected = source_df.agg(*_checksum(source_df)).first().asDict()
    if actual != expected:
        raise RuntimeError(
            f"the compacted rows differ from the table's: {actual} for {expected}"
        )


def _checksum(df: DataFrame) -> list[Column]:
    """Return aggregates that detect lost, duplicated, modified or wrongly partitioned rows."""
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28,0)")
    return [F.count("*").alias("rows"), F.sum(row_hash).alias("hash_sum")]
