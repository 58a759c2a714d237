"""Helpers for running streaming queries and building exactly-once sinks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallystar.sources.filesystem import Location
from tallystar.sources.scratch import checkpointed
from tallystar.sources.table import Table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_streams(
    spark: SparkSession, writers: Sequence[DataStreamWriter], every: str | None = None
) -> None:
    """Run streaming queries from their checkpoints until all available data is processed.

    With a trigger interval such as ``every="1 minute"``, the queries run indefinitely. If one
    fails, all are stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        with _stream_settings(spark):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def build_foreach_batch_writer(
    df: DataFrame, checkpoint: Location, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch's new or updated rows and ID.

    After a restart, the last batch is replayed with the same ID and rows.
    """
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, str(batch_id))
    )


def build_append_writer(
    df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch exactly once, after an optional ``transform``."""

    def append_batch(batch_df: DataFrame, batch: str) -> None:
        if table.has_batch(batch):
            # A replayed batch must still be evaluated so that its state is committed.
            batch_df.count()
        else:
            table.append(transform(batch_df) if transform else batch_df, batch)

    return build_foreach_batch_writer(
        df, _checkpoint_location(table.prepare()), append_batch
    )


def build_upsert_writer(
    df: DataFrame, table: Table, key: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the results of a streaming aggregation into a table.

    Updated rows contain full totals rather than increments, so writes are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        table.upsert(checkpointed(batch_df), key)

    return build_foreach_batch_writer(
        df, _checkpoint_location(table.prepare()), upsert_batch
    )


def _checkpoint_location(table: Table) -> Location:
    return table.location.with_suffix(".progress")


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming settings. Each query started in the block keeps its own copy."""
    settings = {}
    if not spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        # Records may arrive arbitrarily late, so state is never evicted. Store it off-heap.
        settings[_STATE_STORE_PROVIDER_KEY] = _ROCKSDB_PROVIDER
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") != "true":
        # Every partition commits a state store in every micro-batch, so a partition count tuned for
        # batch jobs may be far too high. With dynamic allocation, cluster size gives no useful cap.
        num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
        )

    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
