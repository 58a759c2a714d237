"""Queries that load the feeds into a copy of the stored tables under ``out``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.plans import (
    deliveries,
    dimensions,
    full_load,
    records,
    star_refresh,
    store,
)
from tallystar.plans.star import (
    Star,
    union_fact_tables,
    build_star,
    write_sales_facts_and_dimensions,
)
from tallystar.plans.store import Store
from tallystar.plans.withdrawal import withdraw_files
from tallystar.queries.shared_sql import (
    REP_COLUMNS,
    REP_FEED_CTES,
    SALE_COLUMNS,
    TXNS_CTES,
    round_to_cents,
    date_id,
)
from tallystar.session import run_concurrently
from tallystar.sources.dataset import Dataset
from tallystar.sources.scratch import materialized, resolve_output_folder

_DELIVERY_NAME = "txn_records"


def full_refresh_sales(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the stored sales from the feed and report the status of each year partition."""
    data = Dataset(spark, data_dir)
    sales_table = Store(resolve_output_folder(spark, out)).sales.replace(
        store.dated_sales_with_source(data.sales)
    )
    return full_load.refresh_sales(
        records.parse_valid_txns(data.txn_records), sales_table
    )


YEARS_BEFORE_AND_AFTER_SQL = f"""
WITH {TXNS_CTES},
earlier AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, count(*) AS n
    FROM stored_sales WHERE sale_date IS NOT NULL GROUP BY ALL
),
later AS (SELECT year, count(*) AS n, CAST(sum(qty) AS BIGINT) AS units FROM txns GROUP BY ALL)
SELECT year,
    CASE WHEN later.n IS NULL THEN 'dropped' WHEN earlier.n IS NULL THEN 'created'
         ELSE 'replaced' END AS status,
    coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after, units AS units_after
FROM earlier FULL JOIN later USING (year)
"""


def merge_new_products(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new products from the feed, leaving existing prices unchanged."""
    data = Dataset(spark, data_dir)
    products_table = Store(resolve_output_folder(spark, out)).products.replace(
        data.products
    )
    return deliveries.insert_new_members(
        records.parse_valid_txns(data.txn_records), products_table
    )


MERGED_PRODUCTS_SQL = f"""
WITH {TXNS_CTES}
SELECT *, false AS is_new FROM stored_products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM stored_products)
        + row_number() OVER (ORDER BY file_name, record_no),
    product_name, unitcost, currency, true
FROM first_of_product ANTI JOIN stored_products USING (product_name)
"""


def merge_new_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new customers from the feed, leaving existing rows unchanged."""
    data = Dataset(spark, data_dir)
    customers_table = Store(resolve_output_folder(spark, out)).customers.replace(
        data.customers
    )
    return deliveries.insert_new_members(
        records.parse_valid_txns(data.txn_records), customers_table
    )


MERGED_CUSTOMERS_SQL = f"""
WITH {TXNS_CTES}
SELECT *, false AS is_new FROM stored_customers
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM stored_customers)
        + row_number() OVER (ORDER BY file_name, record_no),
    customer_name, country, true
FROM first_of_customer ANTI JOIN stored_customers USING (customer_name)
"""


def append_sales_batch(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Partition the stored sales by year, append the feed, and return the appended rows."""
    data = Dataset(spark, data_dir)
    sales_table = Store(resolve_output_folder(spark, out)).sales
    txns, _ = run_concurrently(
        spark,
        lambda: materialized(records.parse_valid_txns(data.txn_records)),
        lambda: sales_table.replace(
            store.build_sales(data.sales, order_by=["sale_id"])
        ),
    )
    return deliveries.append_sales(txns, sales_table, _DELIVERY_NAME).select(
        *schemas.SALES
    )


APPENDED_SALES_SQL = f"""
WITH {TXNS_CTES},
earlier AS (SELECT year(sale_date) AS year, count(*) AS n FROM stored_sales GROUP BY ALL)
SELECT txns.year,
    coalesce(n, 0) + row_number() OVER (PARTITION BY txns.year ORDER BY file_name, record_no)
        AS sale_id,
    {SALE_COLUMNS}
FROM txns LEFT JOIN earlier ON earlier.year = txns.year
"""


def upsert_reps(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the rep feed into the stored reps and report the action taken for each rep."""
    data = Dataset(spark, data_dir)
    reps_table = Store(resolve_output_folder(spark, out)).reps.replace(data.reps)
    return deliveries.upsert_reps(data.rep_records, reps_table)


UPSERTED_REPS_SQL = f"""
WITH {REP_FEED_CTES}
SELECT {REP_COLUMNS},
    CASE WHEN rep_id IN (SELECT rep_id FROM stored_reps) THEN 'replaced' ELSE 'inserted' END
        AS action
FROM rep_feed
QUALIFY row_number() OVER (
    PARTITION BY rep_id ORDER BY received_at DESC, file_name DESC, record_no DESC) = 1
UNION ALL
SELECT {REP_COLUMNS}, 'kept' FROM stored_reps ANTI JOIN rep_feed USING (rep_id)
"""


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up existing date, product and customer keys for each valid record; null if unmatched."""
    data = Dataset(spark, data_dir)
    txns = records.parse_valid_txns(data.txn_records)
    time_dim = dimensions.time_dim(data.sales)
    txns_with_keys = dimensions.lookup_keys(
        txns, time_dim, data.products, data.customers
    )
    return txns_with_keys.select(
        *schemas.POSITION, "date_id", "product_id", "customer_id"
    )


DIMENSION_KEYS_SQL = f"""
WITH {TXNS_CTES},
calendar AS (SELECT DISTINCT sale_date, {date_id("sale_date")} AS date_id FROM stored_sales)
SELECT file_name, record_no, date_id, product_id, customer_id
FROM txns
LEFT JOIN calendar USING (sale_date)
LEFT JOIN stored_products USING (product_name)
LEFT JOIN stored_customers USING (customer_name)
"""


def refresh_changed_years(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the sales facts, then load the feed incrementally, rebuilding only affected years."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, out)
    target_store = Store(output_dir / "store")
    star = Star(output_dir / "star")
    txns, *_ = run_concurrently(
        spark,
        lambda: materialized(records.parse_valid_txns(data.txn_records)),
        lambda: target_store.sales.replace(
            store.build_sales(data.sales, order_by=["sale_id"])
        ),
        lambda: target_store.products.replace(data.products),
        lambda: write_sales_facts_and_dimensions(data.sales, data.products, star),
    )
    delivery_years, *_ = run_concurrently(
        spark,
        lambda: store.get_sale_years(txns),
        lambda: deliveries.append_sales(txns, target_store.sales, _DELIVERY_NAME),
        lambda: deliveries.insert_new_members(txns, target_store.products),
    )
    sales = target_store.sales.read()
    products = target_store.products.read()
    changed_years = star_refresh.find_changed_years(
        sales, products, star, delivery_years
    )
    star_refresh.refresh_sales_facts_and_dimensions(
        sales, products, star, changed_years
    )
    facts_with_products = star.sales_facts.read().join(
        star.product_dim.read(), "product_id", "left"
    )
    return facts_with_products.select(
        "date_id", "product_name", "country", "total_amount", "total_units"
    )


REFRESHED_FACTS_SQL = f"""
WITH {TXNS_CTES},
products AS (
    SELECT product_name, unitcost FROM stored_products
    UNION ALL
    SELECT product_name, unitcost FROM first_of_product
    ANTI JOIN stored_products USING (product_name)
),
sales AS (
    SELECT {SALE_COLUMNS} FROM stored_sales WHERE sale_date IS NOT NULL
    UNION ALL
    SELECT {SALE_COLUMNS} FROM txns
)
SELECT {date_id("sale_date")} AS date_id, p.product_name, country,
    {round_to_cents("sum(CAST(unitcost AS DECIMAL(38,6)) * qty)")} AS total_amount,
    CAST(sum(qty) AS BIGINT) AS total_units
FROM sales s LEFT JOIN products p ON p.product_name = s.product_name GROUP BY ALL
"""


def withdraw_loaded_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    name_substring: str = "-Harbor-",
) -> DataFrame:
    """Load the feed, roll back files matching ``name_substring``, and return all remaining facts."""
    output_dir = resolve_output_folder(spark, out)
    target_store = Store(output_dir / "store")
    full_load.load_feed(Dataset(spark, data_dir).txn_records, target_store)
    star = build_star(spark, target_store.location.path, (output_dir / "star").path)
    withdraw_files(target_store, star, F.col("file_name").contains(name_substring))
    key_columns = ["table_name", "date_id", "product_name", "country", "rep_id"]
    return union_fact_tables(star).select(
        *key_columns, "total_amount", "total_units", "txn_count"
    )


FACTS_AFTER_WITHDRAWAL_SQL = f"""
WITH {TXNS_CTES},
sales AS (
    SELECT {date_id("t.sale_date")} AS date_id, product_name, t.country, t.rep_id, t.qty,
        CAST(p.unitcost AS DECIMAL(38,6)) * t.qty AS amount
    FROM txns t JOIN first_of_product p USING (product_name)
    WHERE NOT contains(t.file_name, '-Harbor-')
)
SELECT 'sales_facts' AS table_name, date_id, product_name, country, NULL::BIGINT AS rep_id,
    {round_to_cents("sum(amount)")} AS total_amount, CAST(sum(qty) AS BIGINT) AS total_units,
    NULL::BIGINT AS txn_count
FROM sales GROUP BY date_id, product_name, country
UNION ALL
SELECT 'reps_facts', date_id, NULL, NULL, rep_id, {round_to_cents("sum(amount)")}, NULL, count(*)
FROM sales GROUP BY date_id, rep_id
"""
