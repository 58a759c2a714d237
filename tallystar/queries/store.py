"""Queries that build the individual tables of the normalized store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.functions.dates import iso_date
from tallystar.plans import full_load, records, store
from tallystar.plans.rep_history import build_rep_history
from tallystar.plans.store import Store
from tallystar.queries.shared_sql import (
    REP_COLUMNS,
    REP_FEED_CTES,
    SALE_COLUMNS,
    TXNS_CTES,
)
from tallystar.session import run_concurrently
from tallystar.sources.dataset import Dataset
from tallystar.sources.scratch import checkpointed, materialized, resolve_output_folder
from tallystar.sources.table import Table


def type_txn_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the transaction feed, write accepted and rejected rows separately, and return both."""
    typed_table = full_load.write_typed_txns(
        Dataset(spark, data_dir).txn_records, resolve_output_folder(spark, out)
    )
    return typed_table.read().select(
        *schemas.POSITION,
        "txn_id",
        "rep_id",
        "customer_name",
        "country",
        "sale_date",
        iso_date(F.col("sale_date")).alias("iso_date"),
        "product_name",
        "unitcost",
        "currency",
        "qty",
        F.col("bad_field").alias("reject_reason"),
    )


TYPED_TXNS_SQL = f"""
WITH {TXNS_CTES}
SELECT file_name, record_no, txn_id, rep_id, customer_name, country, sale_date,
    CAST(sale_date AS VARCHAR) AS iso_date, product_name, unitcost, currency, qty, reject_reason
FROM judged_txns
"""


def load_until_first_error(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load each feed file up to its first invalid record, and report the records kept and lost."""
    sales_table = Table(
        resolve_output_folder(spark, out) / "sales", schemas.TRACED_SALES, "year"
    )
    return full_load.load_until_first_error(
        Dataset(spark, data_dir).txn_records, sales_table
    )


FIRST_ERROR_REPORT_SQL = f"""
WITH {TXNS_CTES},
marked AS (
    SELECT *,
        min(record_no) FILTER (reject_reason IS NOT NULL) OVER (PARTITION BY file_name) AS first_bad
    FROM (SELECT DISTINCT * FROM judged_txns)
)
SELECT file_name, count(*) AS record_count, first_bad AS first_bad_record,
    count(*) FILTER (first_bad IS NULL OR record_no < first_bad) AS records_kept,
    CAST(coalesce(sum(qty) FILTER (first_bad IS NULL OR record_no < first_bad), 0) AS BIGINT)
        AS units_kept,
    count(*) FILTER (reject_reason IS NULL AND record_no > first_bad) AS valid_records_lost
FROM marked GROUP BY file_name, first_bad
"""


def build_reps(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the first valid record per rep id to the rep table, and all others to rejects."""
    target_store = Store(resolve_output_folder(spark, out))
    parsed_reps = checkpointed(records.parse_reps(Dataset(spark, data_dir).rep_records))
    run_concurrently(
        spark,
        lambda: target_store.reps.replace(store.build_reps(parsed_reps)),
        lambda: target_store.rejects.replace(store.build_rep_rejects(parsed_reps)),
    )
    return target_store.reps.read()


REPS_SQL = f"""
WITH {REP_FEED_CTES}
SELECT {REP_COLUMNS} FROM rep_feed
QUALIFY row_number() OVER (PARTITION BY rep_id ORDER BY file_name, record_no) = 1
"""


def build_products(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the product table from the feed, keeping the first price for each product name."""
    txns = records.parse_valid_txns(Dataset(spark, data_dir).txn_records)
    return (
        Store(resolve_output_folder(spark, out))
        .products.replace(store.build_products(txns))
        .read()
    )


PRODUCTS_SQL = f"""
WITH {TXNS_CTES}
SELECT row_number() OVER (ORDER BY file_name, record_no) AS product_id,
    product_name, unitcost, currency
FROM first_of_product
"""


def build_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the customer table from the feed, keeping the first country for each customer name."""
    txns = records.parse_valid_txns(Dataset(spark, data_dir).txn_records)
    return (
        Store(resolve_output_folder(spark, out))
        .customers.replace(store.build_customers(txns))
        .read()
    )


CUSTOMERS_SQL = f"""
WITH {TXNS_CTES}
SELECT row_number() OVER (ORDER BY file_name, record_no) AS customer_id, customer_name, country
FROM first_of_customer
"""


def build_sales(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write valid feed records to sales, numbered globally and per year, and others to rejects."""
    output_dir = resolve_output_folder(spark, out)
    sales_table = Table(output_dir / "sales", schemas.LOAD_ORDERED_SALES, "year")
    parsed_txns = materialized(records.parse_txns(Dataset(spark, data_dir).txn_records))
    run_concurrently(
        spark,
        lambda: sales_table.replace(
            store.build_load_ordered_sales(records.filter_accepted(parsed_txns))
        ),
        lambda: Store(output_dir).rejects.replace(records.rejected(parsed_txns)),
    )
    return sales_table.read()


LOAD_ORDERED_SALES_SQL = f"""
WITH {TXNS_CTES},
loaded AS (SELECT *, row_number() OVER (ORDER BY file_name, record_no) AS load_no FROM txns)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY load_no) AS sale_id, load_no,
    {SALE_COLUMNS}
FROM loaded
"""


def split_sales_by_year(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write dated stored sales partitioned by year, renumbered per year, and verify row counts."""
    sales_table = Store(resolve_output_folder(spark, out)).sales
    full_load.split_by_year(Dataset(spark, data_dir).sales, sales_table)
    return sales_table.read().select(*schemas.SALES)


SALES_BY_YEAR_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year,
    row_number() OVER (PARTITION BY year(sale_date) ORDER BY s.sale_id) AS sale_id, {SALE_COLUMNS}
FROM stored_sales s WHERE sale_date IS NOT NULL
"""


def rep_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each rep's territory and commission."""
    history = build_rep_history(
        records.parse_valid_reps(Dataset(spark, data_dir).rep_records)
    )
    table = Table(
        resolve_output_folder(spark, out) / "rep_history", schemas.REP_HISTORY
    )
    return table.replace(history).read()


REP_HISTORY_SQL = f"""
WITH {REP_FEED_CTES},
starts AS (
    SELECT * FROM rep_feed
    WINDOW arrival AS (PARTITION BY rep_id ORDER BY received_at, file_name, record_no)
    QUALIFY territory IS DISTINCT FROM lag(territory) OVER arrival
        OR commission IS DISTINCT FROM lag(commission) OVER arrival
)
SELECT rep_id, CAST(row_number() OVER arrival AS INTEGER) AS version, territory, commission,
    received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM starts
WINDOW arrival AS (PARTITION BY rep_id ORDER BY received_at, file_name, record_no)
"""
