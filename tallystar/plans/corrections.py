"""Keep one current row per transaction id to avoid double-counting re-sent or corrected records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.joins import join_summary
from tallystar.operators.picks import last_per_key
from tallystar.plans import records
from tallystar.session import temporary_settings
from tallystar.sources.filesystem import Location
from tallystar.sources.scratch import checkpointed, materialized
from tallystar.sources.table import Table
from tallystar.sources.versioned_table import VersionedTable

# Consecutive ids share a bucket, so a batch of recent transactions touches few buckets.
_IDS_PER_RUN = 2**20
_BUCKETS = 1024
_TXN_KEY = ["bucket", "txn_id"]
_POSITION_COLUMNS = list(records.SOURCE_ORDER)

# A batch's most frequent ids are spread across tasks if their record count reaches the threshold.
# The estimate only affects how rows are distributed, never the stored result.
_TOP_IDS_EXPR = "approx_top_k(txn_id, 1000, 2000)"
_HOT_ID_THRESHOLD = 1000
# For key-only shuffles. Each key takes a few bytes, so a default-sized partition would hold many
# millions of rows. Table writes still use the default partition size.
_KEY_SHUFFLE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}

_VERSIONS_SCHEMA = {**schemas.ARRIVAL, **schemas.TXN, "bucket": "int"}
_CURRENT_SCHEMA = {**schemas.TXN, "deliveries": "bigint", "bucket": "int"}


class CurrentTxns:
    """Maintains the latest version of each transaction and a log of all distinct versions.

    The log is the source of truth. For each id in a batch, the current row is recomputed from all
    its versions and appended as a newer version. Merges are therefore idempotent, and the result
    does not depend on batch boundaries or batch order.
    """

    def __init__(self, location: Location):
        self._versions = Table(
            location / "versions", _VERSIONS_SCHEMA, "bucket", ["txn_id"]
        )
        current_table = Table(
            location / "current", _CURRENT_SCHEMA, "bucket", ["txn_id"]
        )
        # An id's delivery count increases with every change, so it serves as the version column.
        # Even a hot id gains at most one version per batch.
        self._current = VersionedTable(
            current_table, ["txn_id"], version="deliveries", few_versions=True
        )

    def read(self) -> DataFrame:
        """Return the latest valid record for each id, with its version count in ``deliveries``."""
        return self._current.read().drop("bucket")

    def merge(self, raw_txns: DataFrame) -> None:
        """Merge a batch of raw records without rewriting any files. Invalid records are ignored."""
        bucket = F.pmod(F.expr(f"txn_id div {_IDS_PER_RUN}"), F.lit(_BUCKETS)).cast(
            "int"
        )
        # Records are duplicates only if their raw text also matches, so hash it before parsing.
        raw_txns = raw_txns.withColumn("_spelling", F.xxhash64(*raw_txns.columns))
        batch_df = checkpointed(
            records.parse_valid_txns(raw_txns).withColumn("bucket", bucket)
        )
        range_aggs = [F.collect_set("bucket"), F.min("txn_id"), F.max("txn_id")]
        top_id_counts, buckets, *id_bounds = batch_df.agg(
            F.expr(_TOP_IDS_EXPR), *range_aggs
        ).collect()[0]
        in_batch_range = F.col("bucket").isin(buckets) & F.col("txn_id").between(
            *map(F.lit, id_bounds)
        )
        hot_ids = [
            txn_id for txn_id, count in top_id_counts if count >= _HOT_ID_THRESHOLD
        ]

        # The log's files are listed here, so log_df is a snapshot from before this batch. Match the
        # batch and log on keys first to avoid shuffling full rows when the overlap is small.
        log_df = self._versions.prepare().read().where(in_batch_range)
        with temporary_settings(log_df.sparkSession, _KEY_SHUFFLE_SETTINGS):
            resent_keys = materialized(
                _find_common_keys(log_df, batch_df, _POSITION_COLUMNS)
            )
            existing_ids = materialized(_find_common_keys(log_df, batch_df, _TXN_KEY))
        unlogged_df = (
            batch_df
            if resent_keys.isEmpty()
            else batch_df.join(resent_keys, _POSITION_COLUMNS, "left_anti")
        )
        new_versions = checkpointed(
            _deduplicate_versions(unlogged_df, existing_ids, hot_ids)
        )
        self._versions.append(new_versions)

        prior_versions = join_summary(log_df, existing_ids, _TXN_KEY, "left_semi")
        versions = prior_versions.unionByName(
            new_versions.where(~F.col("_is_sole")).select(*_VERSIONS_SCHEMA)
        )
        delivery_count = F.count("*").alias("deliveries")
        latest_df = last_per_key(
            versions, "txn_id", records.ARRIVAL_ORDER, delivery_count
        )
        existing_df = self._current.log.prepare().read().where(in_batch_range)
        changed_df = latest_df.join(
            existing_df, ["txn_id", "deliveries"], "left_anti"
        ).select(*_CURRENT_SCHEMA)
        with temporary_settings(log_df.sparkSession, _KEY_SHUFFLE_SETTINGS):
            changed_df = checkpointed(changed_df)
        single_version_df = (
            new_versions.where("_is_sole")
            .withColumn("deliveries", F.lit(1))
            .select(*_CURRENT_SCHEMA)
        )
        self._current.upsert(
            changed_df.hint("rebalance", "bucket").unionByName(single_version_df)
        )

    def compact(self) -> None:
        """Reclaim space in the current table where many superseded rows have accumulated."""
        self._current.compact()


def _find_common_keys(
    log_df: DataFrame, batch_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the keys present in both inputs, using an aggregation to avoid hot-key skew."""
    if log_df.isEmpty():
        return log_df.select(key_cols).limit(0)
    union_df = log_df.select(*key_cols, F.lit(0).alias("_side")).union(
        batch_df.select(*key_cols, F.lit(1))
    )
    keys = union_df.groupBy(key_cols).agg(
        (F.min("_side") < F.max("_side")).alias("_is_shared")
    )
    return keys.where("_is_shared").select(key_cols)


def _deduplicate_versions(
    df: DataFrame, existing_ids: DataFrame, hot_ids: list[int]
) -> DataFrame:
    """Deduplicate rows and set ``_is_sole`` where the id is guaranteed to have no other version.

    A single range shuffle on id serves deduplication and version counting, and leaves each task few
    buckets to write. Hot ids would skew a range, so their rows are shuffled on all columns instead.
    """
    is_hot = F.col("txn_id").isin(hot_ids)
    hot_df = df.where(is_hot).distinct().withColumn("_is_sole", F.lit(False))

    # A key-only placeholder row represents an id's logged versions in the count.
    non_hot_df = df.where(~is_hot).unionByName(existing_ids, allowMissingColumns=True)
    id_window = Window.partitionBy("txn_id", "bucket")
    # row_number() shares its sort with the count; distinct() would buffer the rows two more times.
    dedup_window = Window.partitionBy(
        "txn_id", "bucket", *df.drop(*_TXN_KEY).columns
    ).orderBy(F.lit(0))
    deduped_df = (
        non_hot_df.repartitionByRange(*_TXN_KEY)
        .withColumn("_copy", F.row_number().over(dedup_window))
        .where("_copy = 1")
        .withColumn("_is_sole", F.count("*").over(id_window) == 1)
    )
    return (
        deduped_df.where(F.isnotnull("_spelling"))
        .drop("_copy")
        .unionByName(hot_df)
        .drop("_spelling")
    )
