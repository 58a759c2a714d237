"""Streaming jobs that ingest files and records.

Each job stores its tables and checkpoints under ``out``, resumes from them on restart, and returns
after processing all available data, unless ``every`` specifies a trigger interval.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.picks import first_per_key
from tallystar.plans import records
from tallystar.plans.resumable_load import Landing, ResumableLoad
from tallystar.sources import drop_folder
from tallystar.sources.filesystem import Location
from tallystar.sources.scratch import (
    checkpointed,
    freed_afterwards,
    create_scratch_folder,
)
from tallystar.sources.table import Table
from tallystar.streaming.running import (
    build_append_writer,
    build_foreach_batch_writer,
    run_streams,
    build_upsert_writer,
)

_NEW_PRODUCTS_SCHEMA = {
    **schemas.drop_columns(schemas.PRODUCTS, "product_id"),
    "first_seen_at": "timestamp_ntz",
}


def ingest_files(files: DataFrame, out: Location, every: str | None = None) -> Landing:
    """Append each incoming XML file's transactions exactly once, routing invalid data to rejects."""
    landing = Landing(out)
    landing.sales.prepare()
    landing.rejects.prepare()

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        landing.append(checkpointed(records.parse_txn_files(batch_df)), batch)

    txn_files = drop_folder.filter_by_kind(files, drop_folder.TXNS)
    run_streams(
        out.spark,
        [build_foreach_batch_writer(txn_files, out / "progress", process_batch)],
        every,
    )
    return landing


def watch_folder(
    folder: Location, out: Location, every: str | None = None, **markers: str
) -> Landing:
    """Like :func:`ingest_files`, but poll a folder. Producers must move in only complete files.

    Spark's file stream source skips empty files and files whose names begin with ``.`` or ``_``,
    so each trigger lists the folder directly and ingests new files with a resumable load.
    """
    spark, loader = out.spark, ResumableLoad(out)

    def load_new_files(*_) -> None:
        with freed_afterwards():
            loader.run(
                drop_folder.route_files(drop_folder.read_folder(folder), **markers)
            )

    triggers = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    run_streams(
        spark,
        [
            build_foreach_batch_writer(
                triggers, create_scratch_folder(spark), load_new_files
            )
        ],
        every,
    )
    return loader.landing


def deduplicate_txns(
    raw_txns: DataFrame, out: Location, every: str | None = None
) -> Table:
    """Append each distinct valid transaction exactly once, however late its duplicates arrive.

    A streaming ``dropDuplicates`` would send all duplicates of a transaction to one task. An
    aggregation combines them before the shuffle and detects the first occurrence using the
    micro-batch timestamp, which is constant within a batch and preserved on replay.
    """
    table = Table(out / "distinct_txns", {**schemas.TXN, "year": "int"}, "year")
    first_occurrences = (
        records.parse_valid_txns(raw_txns)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*schemas.TXN)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
        .where("is_first")
        .withColumn("year", F.year("sale_date"))
    )
    run_streams(out.spark, [build_append_writer(first_occurrences, table)], every)
    return table


def register_new_products(
    raw_txns: DataFrame, products: DataFrame, out: Location, every: str | None = None
) -> Table:
    """Maintain a table of products missing from the store, using each one's earliest valid record.

    An out-of-order record (received earlier but processed later) replaces the existing row.
    """
    table = Table(out / "new_products", _NEW_PRODUCTS_SCHEMA)
    unmatched_txns = (
        records.parse_valid_txns(raw_txns)
        .select("product_name", "unitcost", "currency", *records.ARRIVAL_ORDER)
        .join(products, "product_name", "left_anti")
    )
    new_products = first_per_key(unmatched_txns, "product_name", records.ARRIVAL_ORDER)
    new_products = new_products.withColumnRenamed("received_at", "first_seen_at")
    run_streams(
        out.spark, [build_upsert_writer(new_products, table, ["product_name"])], every
    )
    return table
