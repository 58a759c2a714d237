"""Streaming queries that process all available input from a feed and return the output table.

When rerun with the same ``out``, each query resumes from its checkpoint and reads only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from tallystar.queries.shared_sql import (
    SALE_COLUMNS,
    TXNS_CTES,
    round_to_cents,
    date_id,
    mean_cents,
)
from tallystar.sources.dataset import Dataset
from tallystar.sources.scratch import resolve_output_folder
from tallystar.streaming import aggregates, ingest

_PRICED_TXNS_CTES = f"""{TXNS_CTES},
priced AS (
    SELECT t.*, p.product_id, CAST(p.unitcost AS DECIMAL(38,6)) * t.qty AS amount
    FROM txns t LEFT JOIN stored_products p ON p.product_name = t.product_name
)"""


def stream_xml_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append the transactions from each incoming XML file to a sales table exactly once."""
    files = Dataset(spark, data_dir).arriving_xml_files
    return ingest.ingest_files(files, resolve_output_folder(spark, out)).sales.read()


def stream_sales_facts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the daily sales facts; late-arriving records update earlier days."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, out)
    table = aggregates.maintain_sales_facts(
        dataset.stream("txn_records"), dataset.products, output_dir
    )
    return table.read().drop("year", *aggregates.STATE_COLUMNS)


FEED_SALES_FACTS_SQL = f"""
WITH {_PRICED_TXNS_CTES}
SELECT {date_id("sale_date")} AS date_id, product_id, country,
    {round_to_cents("sum(amount)")} AS total_amount, CAST(sum(qty) AS BIGINT) AS total_units
FROM priced GROUP BY ALL
"""


def stream_reps_facts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each rep's daily total and average sale amount."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, out)
    txn_stream = dataset.stream("txn_records")
    table = aggregates.maintain_reps_facts(
        txn_stream, dataset.products, dataset.reps, output_dir
    )
    return table.read().select(
        "rep_id",
        "date_id",
        "rep_name",
        "total_sales_amount",
        "average_sales_amount",
        "txn_count",
    )


FEED_REPS_FACTS_SQL = f"""
WITH {_PRICED_TXNS_CTES}
SELECT rep_id, {date_id("sale_date")} AS date_id, first_name || ' ' || surname AS rep_name,
    {round_to_cents("sum(amount)")} AS total_sales_amount,
    {mean_cents("sum(amount)", "count(amount)")} AS average_sales_amount,
    count(amount) AS txn_count
FROM priced LEFT JOIN stored_reps USING (rep_id) GROUP BY ALL
"""


def stream_new_products(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Register incoming products that are missing from the store, with their first-seen price."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, out)
    return ingest.register_new_products(
        dataset.stream("txn_records"), dataset.products, output_dir
    ).read()


NEW_PRODUCTS_SQL = f"""
WITH {TXNS_CTES}
SELECT product_name, unitcost, currency, received_at AS first_seen_at
FROM txns ANTI JOIN stored_products USING (product_name)
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY received_at, file_name, record_no) = 1
"""


def stream_dedup_txns(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the transaction stream, dropping replayed rows and redelivered copies."""
    txn_stream = Dataset(spark, data_dir).stream("txn_records")
    return (
        ingest.deduplicate_txns(txn_stream, resolve_output_folder(spark, out))
        .read()
        .drop("year")
    )


DISTINCT_TXNS_SQL = (
    f"WITH {TXNS_CTES} SELECT DISTINCT {SALE_COLUMNS}, unitcost, currency FROM txns"
)


def stream_feed_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report feed volume, invalid records and sales by unknown reps for each arrival date."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, out)
    file_metrics_table = aggregates.monitor_feed(
        dataset.stream("txn_records"), dataset.reps, output_dir
    )
    return aggregates.daily_feed_health(file_metrics_table.read())


FEED_HEALTH_SQL = f"""
WITH {TXNS_CTES}
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS record_count,
    count(reject_reason) AS invalid_count,
    count(*) FILTER (reject_reason IS NULL AND r.rep_id IS NULL) AS unknown_rep_count,
    count(DISTINCT file_name) AS file_count
FROM judged_txns t LEFT JOIN stored_reps r ON r.rep_id = t.rep_id GROUP BY ALL
"""
