"""Full loads that overwrite existing data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.plans import records
from tallystar.plans import store as normalized
from tallystar.plans.resumable_load import Landing
from tallystar.plans.store import Store
from tallystar.session import run_concurrently
from tallystar.sources.drop_folder import get_skipped_files, read_folder
from tallystar.sources.filesystem import Location
from tallystar.sources.scratch import checkpointed, materialized
from tallystar.sources.table import Table

logger = logging.getLogger(__name__)

_TYPED_TXNS_SCHEMA = {
    **schemas.ARRIVAL,
    **schemas.TXN,
    **schemas.REJECTS,
    "is_rejected": "int",
}


@dataclass(frozen=True)
class YearSplitResult:
    """Row counts written per year, and the number of sales skipped for having no date."""

    rows_per_year: dict[int, int]
    undated_rows: int


def load_folder(spark: SparkSession, folder: str, store_path: str) -> dict[int, int]:
    """Overwrite the store with the contents of a drop folder. Returns sales counts per year."""
    return load_files(
        read_folder(Location(spark, folder)), Store(Location(spark, store_path))
    )


def load_files(
    files: DataFrame, store: Store, source: str | None = None
) -> dict[int, int]:
    """Overwrite the store with the contents of routed XML files. Returns sales counts per year.

    Malformed files and invalid records are written to the store's ``rejects``, and the names of
    files that match no pattern to its ``skipped_files``. Neither fails the load.
    """
    return _replace_store(
        *records.parse_files(files), get_skipped_files(files), store, source
    )


def load_landed(landing: Landing, files: DataFrame, store: Store) -> dict[int, int]:
    """Like :func:`load_files`, but use the transactions landed by a resumable load or a stream.

    Only the rep files are parsed, so a folder too large for a single batch is never read twice.
    """
    typed_reps = checkpointed(records.parse_rep_files(files))
    return _replace_store(landing.read(), typed_reps, get_skipped_files(files), store)


def load_feed(
    raw_txns: DataFrame, store: Store, raw_reps: DataFrame | None = None
) -> dict[int, int]:
    """Like :func:`load_files`, but load from feeds of untyped records."""
    spark = store.spark
    raw_reps = (
        schemas.create_empty_df(spark, schemas.REP_RECORDS)
        if raw_reps is None
        else raw_reps
    )
    typed_dfs = materialized(records.parse_txns(raw_txns)), checkpointed(
        records.parse_reps(raw_reps)
    )
    return _replace_store(
        *typed_dfs, schemas.create_empty_df(spark, schemas.SKIPPED_FILES), store
    )


def log_skipped_files(skipped_files: DataFrame, limit: int = 20) -> None:
    """Log up to ``limit`` files that match no pattern; the store's table has the full list."""
    for path, reason in skipped_files.orderBy("file_path").head(limit):
        logger.warning("%s was not loaded: %s", path, reason)


def write_typed_txns(raw_txns: DataFrame, output_dir: Location) -> Table:
    """Parse and write a feed in one pass, partitioned into accepted and rejected rows."""
    table = Table(output_dir / "typed_txns", _TYPED_TXNS_SCHEMA, "is_rejected")
    typed_txns = records.parse_txns(raw_txns)
    return table.replace(typed_txns.withColumn("is_rejected", F.isnotnull("reason")))


def split_by_year(staged_sales: DataFrame, sales: Table) -> YearSplitResult:
    """Overwrite ``sales`` with the dated staged sales, renumbered per year in load order."""
    expected_counts = dict(staged_sales.groupBy(F.year("sale_date")).count().collect())
    undated_count = expected_counts.pop(None, 0)
    numbered_sales = normalized.build_sales(
        staged_sales, ["sale_id"], total=sum(expected_counts.values())
    )
    written_counts = sales.replace(numbered_sales).partition_counts()
    result = YearSplitResult(written_counts, undated_count)
    if written_counts != expected_counts:
        raise RuntimeError(
            f"wrote {written_counts} sales per year, but {expected_counts} were staged"
        )
    logger.info("split into %s: %s", sales.location.path, result)
    return result


def refresh_sales(txns: DataFrame, sales: Table) -> DataFrame:
    """Overwrite ``sales`` with valid transactions and report each year's status and counts."""
    stats_before, txns = run_concurrently(
        sales.spark,
        lambda: checkpointed(
            sales.prepare()
            .read()
            .groupBy("year")
            .agg(F.count("*").alias("rows_before"))
        ),
        lambda: materialized(txns),
    )
    sales.replace(normalized.build_sales(txns))
    stats_after = (
        sales.read()
        .groupBy("year")
        .agg(F.count("*").alias("rows_after"), F.sum("qty").alias("units_after"))
    )
    status = (
        F.when(F.isnull("rows_after"), "dropped")
        .when(F.isnull("rows_before"), "created")
        .otherwise("replaced")
    )
    report = stats_before.join(stats_after, "year", "full").select(
        "year", status.alias("status"), "rows_before", "rows_after", "units_after"
    )
    return report.fillna(0, ["rows_before", "rows_after"])


def load_until_first_error(raw_txns: DataFrame, sales: Table) -> DataFrame:
    """Load each file only up to its first invalid record (strict mode).

    Overwrites ``sales``, a table with source-file lineage, with the records before that point, and
    reports the valid records loaded and discarded per file. Identical rows are deduplicated.
    """
    typed_txns = checkpointed(
        records.parse_txns(raw_txns.distinct()).drop("bad_field", "record")
    )
    is_valid = F.isnull("reason")
    first_bad_record = F.col("first_bad_record")
    file_stats = materialized(
        typed_txns.groupBy("file_name").agg(
            F.count("*").alias("record_count"),
            F.count_if(is_valid).alias("valid_count"),
            F.min(F.when(~is_valid, F.col("record_no"))).alias("first_bad_record"),
        )
    )
    txns_with_cutoff = typed_txns.join(
        file_stats.select("file_name", first_bad_record).dropna(), "file_name", "left"
    )
    txns_to_load = txns_with_cutoff.where(
        first_bad_record.isNull() | (F.col("record_no") < first_bad_record)
    )
    load_stats = (
        sales.replace(normalized.build_traced_sales(txns_to_load))
        .read()
        .groupBy(F.col("file_path").alias("file_name"))
        .agg(F.count("*").alias("records_kept"), F.sum("qty").alias("units_kept"))
    )
    report = file_stats.join(load_stats, "file_name", "left").fillna(
        0, ["records_kept", "units_kept"]
    )
    discarded_count = (F.col("valid_count") - F.col("records_kept")).alias(
        "valid_records_lost"
    )
    return report.select(
        "file_name",
        "record_count",
        first_bad_record,
        "records_kept",
        "units_kept",
        discarded_count,
    )


def _replace_store(
    typed_txns: DataFrame,
    typed_reps: DataFrame,
    skipped_files: DataFrame,
    store: Store,
    source: str | None = None,
) -> dict[int, int]:
    txns = records.filter_accepted(typed_txns)
    with store.rebuilding(source):
        run_concurrently(
            store.spark,
            lambda: store.sales.replace(normalized.build_sales(txns)),
            lambda: store.products.replace(normalized.build_products(txns)),
            lambda: store.customers.replace(normalized.build_customers(txns)),
            lambda: store.reps.replace(normalized.build_reps(typed_reps)),
            lambda: store.rejects.replace(
                normalized.build_rejects(typed_txns, typed_reps)
            ),
            lambda: log_skipped_files(
                store.skipped_files.replace(skipped_files).read()
            ),
        )
    rows_per_year = store.sales.partition_counts()
    logger.info("sales per year in %s: %s", store.location.path, rows_per_year)
    return rows_per_year
