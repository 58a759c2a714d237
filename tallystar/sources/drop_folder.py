"""Read the drop folder where senders deliver XML files as a DataFrame with one row per file.

The DataFrame has ``file_path`` (relative to the folder), ``modified_at``, ``size_bytes`` and
``kind``. Files packed into a table also have an ``xml_text`` column. Files on a file system have a
``folder`` column instead and are opened lazily by the task that needs them. They are read as bytes
so that each file's declared encoding applies.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.sources import raw_files
from tallystar.sources.filesystem import Location
from tallystar.sources.scratch import materialized

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(raw_files)

REPS = "reps"
TXNS = "txns"
UNKNOWN = "unknown"
NOT_LISTED = "not_listed"

# File name substrings that identify rep files and transaction files.
REP_MARKER = "Reps"
TXN_MARKER = "SalesTxn"

_BYTES_PER_TASK = 128 * 2**20
_FILE_OPEN_COST_BYTES = 64 * 2**10


def route_files(
    files: DataFrame, rep_marker: str = REP_MARKER, txn_marker: str = TXN_MARKER
) -> DataFrame:
    """Add a ``kind`` column that classifies each file by name.

    Matching is case-sensitive and the rep marker takes precedence. Only top-level files ending in
    ``.xml`` belong to a delivery.
    """
    path = F.col("file_path")
    kind = (
        F.when(path.contains("/") | ~path.endswith(".xml"), NOT_LISTED)
        .when(path.contains(rep_marker), REPS)
        .when(path.contains(txn_marker), TXNS)
        .otherwise(UNKNOWN)
    )
    return files.withColumn("kind", kind)


def filter_by_kind(files: DataFrame, *kinds: str) -> DataFrame:
    """Return the files of the given kinds. Excluded files on a file system are never opened."""
    return files.where(F.col("kind").isin(*kinds))


def skip_reason() -> Column:
    """Return a column with the reason a routed file is skipped, or null if it is loaded."""
    kind = F.col("kind")
    path_reason = F.when(F.col("file_path").contains("/"), "subfolder").otherwise(
        "wrong_ending"
    )
    return F.when(kind == NOT_LISTED, path_reason).when(kind == UNKNOWN, "unknown_name")


def get_skipped_files(files: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``reason`` for each file that loads skip."""
    return filter_by_kind(files, UNKNOWN, NOT_LISTED).select(
        "file_path", skip_reason().alias("reason")
    )


def read_folder(folder: Location, subfolders: bool = False) -> DataFrame:
    """List a folder's top-level files in a Spark task, regardless of name or size.

    If ``subfolders`` is true, list recursively, parallelizing within each level. Loads never read
    files in subfolders.
    """
    spark, uri = folder.spark, folder.uri()

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = raw_files.FolderClient()
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                yield from client.entries(uri, path)

    schema = from_arrow_schema(raw_files.ENTRIES_SCHEMA, prefer_timestamp_ntz=True)
    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    level_dfs = []
    while not level_dfs or (subfolders and not pending_df.isEmpty()):
        level_dfs.append(materialized(pending_df.mapInArrow(list_folders, schema)))
        pending_df = _repartition_files(level_dfs[-1].where("is_folder"), 0)
    files = (
        reduce(DataFrame.union, level_dfs)
        .where("NOT is_folder")
        .dropna()
        .drop("is_folder")
    )
    cost_bytes = (
        files.agg(F.sum(F.col("size_bytes") + _FILE_OPEN_COST_BYTES)).collect()[0][0]
        or 0
    )
    return route_files(
        _repartition_files(files, cost_bytes).withColumn("folder", F.lit(uri))
    )


def from_packed(files: DataFrame, xml_bytes: int) -> DataFrame:
    """Build a routed file listing from a table or stream of packed files.

    ``xml_bytes`` is the approximate total size of the ``xml_text`` column.
    """
    size = F.octet_length("xml_text").cast("bigint")
    return route_files(
        _repartition_files(files.withColumn("size_bytes", size), xml_bytes)
    )


def is_packed(files: DataFrame) -> bool:
    """Return whether the file contents are stored inline in an ``xml_text`` column."""
    return "xml_text" in files.columns


def content_digest(files: DataFrame) -> Column:
    """Return a column with the SHA-256 digest of each file's contents."""
    if is_packed(files):
        return F.sha2("xml_text", 256)

    @F.arrow_udf("string")
    def compute_digests(uris: pa.Array, paths: pa.Array) -> pa.Array:
        stored_files = map(
            raw_files.FolderClient().file, uris.to_pylist(), paths.to_pylist()
        )
        return pa.array([file.sha256() for file in stored_files], pa.string())

    return compute_digests("folder", "file_path")


def _repartition_files(files: DataFrame, xml_bytes: int) -> DataFrame:
    """Repartition the files evenly, since parsing a file costs far more than shuffling it."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(
        max(parallelism, math.ceil(xml_bytes / _BYTES_PER_TASK)), "file_path"
    )
