"""Load transaction files in batches so that an interrupted run can resume."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.ordered import Ordered
from tallystar.plans import records
from tallystar.plans.store import build_traced_sales
from tallystar.session import run_concurrently
from tallystar.sources import drop_folder
from tallystar.sources.filesystem import Location
from tallystar.sources.scratch import checkpointed
from tallystar.sources.table import Table

logger = logging.getLogger(__name__)

BYTES_PER_BATCH = 32 * 2**30

_ARRIVAL_ORDER = ("modified_at", "file_path")
_CLAIMS_SCHEMA = {"file_path": "string", "batch": "int"}
_FINISHED_FILES_SCHEMA = {
    "file_path": "string",
    "status": "string",
    "records_rejected": "bigint",
}


class Landing:
    """Landing tables for sales with source-file lineage and for rejects from the same files."""

    def __init__(self, location: Location):
        self.location = location
        self.sales = Table(location / "sales", schemas.TRACED_SALES, "year")
        self.rejects = Table(location / "rejects", schemas.REJECTS)

    def read(self) -> DataFrame:
        """Return all typed records appended so far, both accepted and rejected."""
        accepted_df = self.sales.read().withColumnRenamed("file_path", "file_name")
        return accepted_df.unionByName(self.rejects.read(), allowMissingColumns=True)

    def append(self, typed_txns: DataFrame, batch_id: str) -> None:
        """Idempotently append a batch of typed records to the sales and rejects tables."""
        run_concurrently(
            self.location.spark,
            lambda: self.sales.append(
                build_traced_sales(records.filter_accepted(typed_txns)), batch_id
            ),
            lambda: self.rejects.append(records.rejected(typed_txns), batch_id),
        )


class ResumableLoad:
    """Loads each transaction file into a :class:`Landing` exactly once.

    New files are first claimed for numbered batches. Each batch appends its files' rows and then
    marks the files as finished. Every append is keyed by batch id, so an interrupted batch is
    retried with the same files and only the missing appends are applied.
    """

    def __init__(self, location: Location):
        self.landing = Landing(location)
        self._claims = Table(location / "claimed_files", _CLAIMS_SCHEMA, "batch")
        self._finished = Table(location / "finished_files", _FINISHED_FILES_SCHEMA)

    def run(
        self,
        files: DataFrame,
        batch_bytes: int = BYTES_PER_BATCH,
        max_batches: int | None = None,
    ) -> int:
        """Load the routed files that are not finished yet. Returns the number of batches run.

        A batch ends with the file that brings it to ``batch_bytes``; an interruption loses at most
        one batch of work. ``max_batches`` limits this run and leaves the rest for the next one.
        """
        files = drop_folder.filter_by_kind(files, drop_folder.TXNS)
        for table in (
            self._claims,
            self._finished,
            self.landing.sales,
            self.landing.rejects,
        ):
            table.prepare()
        self._claim_new_files(files, batch_bytes)
        batch_ids = self._pending_batches()[:max_batches]
        for batch_id in batch_ids:
            self._load_batch(files, batch_id)
        return len(batch_ids)

    def status(self) -> DataFrame:
        """Return one row per finished file, with counts read back from the sales table."""
        load_stats = (
            self.landing.sales.read()
            .groupBy("file_path")
            .agg(F.count("*").alias("sales_stored"), F.sum("qty").alias("units_stored"))
        )
        return (
            self._finished.read()
            .join(load_stats, "file_path", "left")
            .select(
                "file_path",
                "status",
                "sales_stored",
                "units_stored",
                "records_rejected",
            )
            .fillna(0)
        )

    def _pending_batches(self) -> list[int]:
        claimed_batch_ids = self._claims.partitions()
        return [
            batch_id
            for batch_id in claimed_batch_ids
            if not self._finished.has_batch(str(batch_id))
        ]

    def _claimed(self, *batch_ids: int) -> DataFrame:
        return (
            self._claims.read()
            .where(F.col("batch").isin(*batch_ids))
            .select("file_path")
        )

    def _claim_new_files(self, files: DataFrame, batch_bytes: int) -> None:
        claimed_paths = self._finished.read().select("file_path")
        claimed_paths = claimed_paths.unionByName(
            self._claimed(*self._pending_batches())
        )
        file_metadata = files.select(*_ARRIVAL_ORDER, "size_bytes")
        new_files = checkpointed(
            file_metadata.join(claimed_paths, "file_path", "left_anti")
        )
        if not new_files.isEmpty():
            next_batch_id = max(self._claims.partitions(), default=0) + 1
            batch_id = (
                F.floor((F.col("so_far") - F.col("size_bytes")) / batch_bytes)
                + next_batch_id
            )
            ordered_files = (
                Ordered.by(new_files, *_ARRIVAL_ORDER)
                .running_sum("so_far", "size_bytes")
                .rows
            )
            self._claims.append(ordered_files.withColumn("batch", batch_id))

    def _load_batch(self, files: DataFrame, batch_id: int) -> None:
        claimed_files = files.join(self._claimed(batch_id), "file_path", "left_semi")
        batch_files = checkpointed(claimed_files.select(*_ARRIVAL_ORDER))
        typed_txns = checkpointed(
            records.parse_txn_files(
                claimed_files.where(_arrival_range_filter(batch_files))
            )
        )
        self.landing.append(typed_txns, str(batch_id))
        self._finished.append(
            _summarize_file_outcomes(batch_files, typed_txns), str(batch_id)
        )
        logger.info("finished batch %d in %s", batch_id, self.landing.location.path)


def _arrival_range_filter(batch_files: DataFrame) -> Column:
    """Build a filter on the batch's arrival time range. Unlike a join, it enables file pruning."""
    arrival_time = F.col("modified_at")
    time_bounds = batch_files.agg(
        F.min(arrival_time).cast("string"), F.max(arrival_time).cast("string")
    )
    min_time, max_time = (
        F.lit(bound).cast("timestamp_ntz") for bound in time_bounds.collect()[0]
    )
    return arrival_time.between(min_time, max_time) | arrival_time.isNull()


def _summarize_file_outcomes(
    batch_files: DataFrame, typed_txns: DataFrame
) -> DataFrame:
    is_ill_formed = F.col("reason") == records.ILL_FORMED
    reject_stats = (
        records.rejected(typed_txns)
        .groupBy(F.col("file_name").alias("file_path"))
        .agg(
            F.when(F.bool_or(is_ill_formed), records.ILL_FORMED).alias("status"),
            F.count_if(~is_ill_formed).alias("records_rejected"),
        )
    )
    outcomes = batch_files.join(reject_stats, "file_path", "left")
    return outcomes.fillna({"status": "loaded", "records_rejected": 0})
