"""Streaming jobs that maintain aggregates incrementally.

There is no watermark: a sale may arrive years late and must still count toward its sale date.
Totals are therefore kept in the output tables rather than in a state store that could never evict
them, and each micro-batch reads and writes only the affected dates.

Each job stores its tables and checkpoints under ``out``, resumes from them on restart, and returns
after processing all available data, unless ``every`` specifies a trigger interval.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.functions.dates import date_key
from tallystar.functions.money import mean_rounded_to_cents, round_to_cents
from tallystar.plans import facts, records
from tallystar.plans.store import filter_dated_sales
from tallystar.session import run_concurrently
from tallystar.sources.filesystem import Location
from tallystar.sources.scratch import checkpointed
from tallystar.sources.table import Table
from tallystar.sources.versioned_table import VersionedTable
from tallystar.streaming.running import (
    build_append_writer,
    build_foreach_batch_writer,
    run_streams,
)

BATCHES_PER_COMPACTION = 100

# Columns needed to update a fact incrementally: its unrounded amount and its micro-batch ID.
STATE_COLUMNS = {"amount": schemas.EXACT_AMOUNT, "batch": "bigint"}

_FEED_COUNT_COLUMNS = ["record_count", "invalid_count", "unknown_rep_count"]
_FEED_FILES_SCHEMA = {
    "received_date": "date",
    "file_name": "string",
    **dict.fromkeys(_FEED_COUNT_COLUMNS, "bigint"),
    "year": "int",
}


def maintain_sales_facts(
    raw_txns: DataFrame, products: DataFrame, out: Location, every: str | None = None
) -> VersionedTable:
    """Update daily sales facts from a feed at stored prices, writing invalid records to rejects."""
    table = _daily_totals_table(
        out / "sales_facts", schemas.SALES_FACTS, "product_id", "country"
    )
    rejects = Table(out / "rejects", schemas.REJECTS).prepare()

    def finalize(totals: DataFrame) -> DataFrame:
        return totals.withColumn("total_amount", round_to_cents(F.col("amount")))

    def process_batch(parsed_txns: DataFrame, batch: str) -> None:
        parsed_txns = checkpointed(parsed_txns)
        sales = facts.priced(records.filter_accepted(parsed_txns), products)
        sales = sales.withColumnRenamed("qty", "total_units")
        run_concurrently(
            out.spark,
            lambda: _upsert_totals(
                table, sales, ["amount", "total_units"], finalize, batch
            ),
            lambda: rejects.append(records.rejected(parsed_txns), batch),
        )

    parsed_txns = records.parse_txns(raw_txns)
    run_streams(
        out.spark,
        [
            build_foreach_batch_writer(
                parsed_txns, out / "sales_facts.progress", process_batch
            )
        ],
        every,
    )
    return table


def maintain_reps_facts(
    raw_txns: DataFrame,
    products: DataFrame,
    reps: DataFrame,
    out: Location,
    every: str | None = None,
) -> VersionedTable:
    """Update each rep's daily total and mean sale amount from a feed, using stored prices."""
    table = _daily_totals_table(out / "reps_facts", schemas.REPS_FACTS, "rep_id")
    amount = F.col("amount")

    def finalize(totals: DataFrame) -> DataFrame:
        mean = mean_rounded_to_cents(amount, F.col("txn_count"))
        rounded_cols = {
            "total_sales_amount": round_to_cents(amount),
            "average_sales_amount": mean,
        }
        return facts.with_rep_name(totals.withColumns(rounded_cols), reps)

    def process_batch(txns: DataFrame, batch: str) -> None:
        sales = facts.priced(txns, products).withColumn(
            "txn_count", amount.isNotNull().cast("int")
        )
        _upsert_totals(table, sales, ["amount", "txn_count"], finalize, batch)

    valid_txns = records.parse_valid_txns(raw_txns)
    run_streams(
        out.spark,
        [
            build_foreach_batch_writer(
                valid_txns, out / "reps_facts.progress", process_batch
            )
        ],
        every,
    )
    return table


def monitor_feed(
    raw_txns: DataFrame, reps: DataFrame, out: Location, every: str | None = None
) -> Table:
    """Log each micro-batch's total, invalid and unknown-rep record counts by day and file.

    The counts are additive, so the stream is stateless.
    """
    table = Table(out / "feed_counts", _FEED_FILES_SCHEMA, "year")
    known_reps = reps.select("rep_id", F.lit(True).alias("is_known"))

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def count_records(parsed_txns: DataFrame) -> DataFrame:
        day = F.to_date("received_at").alias("received_date")
        is_valid = F.isnull("reason")
        return (
            parsed_txns.groupBy(day, "file_name", "rep_id", "reason")
            .count()
            .join(known_reps, "rep_id", "left")
            .groupBy("received_date", "file_name")
            .agg(
                F.sum("count").alias("record_count"),
                sum_counts_where(~is_valid).alias("invalid_count"),
                sum_counts_where(is_valid & F.isnull("is_known")).alias(
                    "unknown_rep_count"
                ),
            )
            .withColumn("year", F.year("received_date"))
        )

    parsed_txns = records.parse_txns(raw_txns).select(
        "received_at", "file_name", "rep_id", "reason"
    )
    run_streams(
        out.spark, [build_append_writer(parsed_txns, table, count_records)], every
    )
    return table


def daily_feed_health(feed_counts: DataFrame) -> DataFrame:
    """Sum the :func:`monitor_feed` counts and count distinct files for each received date."""
    totals = (F.sum(name).alias(name) for name in _FEED_COUNT_COLUMNS)
    file_count = F.count_distinct("file_name").alias("file_count")
    return feed_counts.groupBy("received_date").agg(*totals, file_count)


def _daily_totals_table(
    location: Location, fact_schema: schemas.Schema, *key: str
) -> VersionedTable:
    schema = {
        **schemas.drop_columns(fact_schema, next(iter(fact_schema))),
        **STATE_COLUMNS,
    }
    log = Table(location, schema, "year", sort_by=["date_id"]).prepare()
    return VersionedTable(log, ["date_id", *key], version="batch")


def _upsert_totals(
    table: VersionedTable,
    sales: DataFrame,
    measures: list[str],
    finalize: Callable[[DataFrame], DataFrame],
    batch: str,
) -> None:
    """Upsert the facts changed by a micro-batch, skipping replayed batches already applied."""
    if table.log.prepare().has_batch(batch):
        return
    group_cols = ["year", *table.key]
    sums = [F.sum(name).alias(name) for name in measures]
    increments = (
        filter_dated_sales(sales)
        .withColumn("date_id", date_key("sale_date"))
        .groupBy(group_cols)
        .agg(*sums)
    )
    increments = checkpointed(increments.withColumn("batch", F.lit(int(batch))))
    years, date_ids = increments.agg(
        F.collect_set("year"), F.collect_set("date_id")
    ).collect()[0]
    existing = table.read(F.col("year").isin(years) & F.col("date_id").isin(date_ids))
    grouped = increments.union(existing.select(increments.columns)).groupBy(group_cols)
    updated = grouped.agg(*sums, F.max("batch").alias("batch")).where(
        F.col("batch") == int(batch)
    )
    table.upsert(finalize(updated), batch)
    if (int(batch) + 1) % BATCHES_PER_COMPACTION == 0:
        table.compact()
