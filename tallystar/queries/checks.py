"""Data quality queries for the feeds and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans import facts, records
from tallystar.quality import customers, feeds, profile, rules, sales
from tallystar.queries.shared_sql import (
    FACTS_CTES,
    REP_FEED_CTES,
    SALE_COLUMNS,
    TXNS_CTES,
    round_to_cents,
)
from tallystar.sources.dataset import TABLES, Dataset

_STORED_TABLES = [name for name in TABLES if name.startswith("stored_")]


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would violate a primary key, unique or not-null constraint."""
    data = Dataset(spark, data_dir)
    return rules.key_violations(
        data.rep_records, data.reps, data.txn_records, data.products
    )


KEY_VIOLATIONS_SQL = f"""
WITH {REP_FEED_CTES},
all_ids AS (SELECT rep_id FROM coded_reps UNION ALL SELECT rep_id FROM stored_reps),
missing AS (
    SELECT 'rep_id_not_null' AS rule FROM coded_reps WHERE rep_id IS NULL
    UNION ALL SELECT 'product_name_not_null' FROM txn_records WHERE product_name IS NULL
    UNION ALL SELECT 'customer_name_not_null' FROM txn_records WHERE customer_name IS NULL
)
SELECT 'rep_id_unique' AS rule, CAST(rep_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM all_ids WHERE rep_id IS NOT NULL GROUP BY rep_id HAVING count(*) > 1
UNION ALL
SELECT 'product_name_unique', lower(product_name), count(*)
FROM stored_products GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT rule, NULL, count(*) FROM missing GROUP BY rule
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reps, customers and products referenced by sales but missing from the store."""
    data = Dataset(spark, data_dir)
    return rules.foreign_key_violations(
        data.sales, data.reps, data.customers, data.products
    )


FOREIGN_KEY_VIOLATIONS_SQL = """
WITH orphans AS (
    SELECT 'rep_id' AS column_name, CAST(rep_id AS VARCHAR) AS orphan_value, sale_id
    FROM stored_sales ANTI JOIN stored_reps USING (rep_id)
    UNION ALL
    SELECT 'customer_name', customer_name, sale_id
    FROM stored_sales ANTI JOIN stored_customers USING (customer_name)
    UNION ALL
    SELECT 'product_name', product_name, sale_id
    FROM stored_sales ANTI JOIN stored_products USING (product_name)
)
SELECT column_name, orphan_value, count(*) AS sale_count, min(sale_id) AS first_sale_id
FROM orphans WHERE orphan_value IS NOT NULL GROUP BY ALL
"""


def check_star_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count star schema rows that would violate a relational target's column constraints."""
    data = Dataset(spark, data_dir)
    return rules.column_violations(
        data.products,
        facts.sales_facts(data.sales, data.products),
        facts.reps_facts(data.sales, data.products, data.reps),
    )


COLUMN_VIOLATIONS_SQL = f"""
WITH {FACTS_CTES}
SELECT 'name_length' AS rule, count(*) AS checked_rows,
    count(*) FILTER (length(product_name) > 255) AS violations
FROM stored_products
UNION ALL
SELECT 'currency_length', count(*), count(*) FILTER (length(currency) > 3) FROM stored_products
UNION ALL
SELECT 'country_length', count(*), count(*) FILTER (length(country) > 255) FROM sales_facts
UNION ALL
SELECT 'amount_range', count(*), count(*) FILTER (abs(total_amount) > 99999999.99) FROM sales_facts
UNION ALL
SELECT 'units_range', count(*), count(total_units) - count(TRY_CAST(total_units AS INTEGER))
FROM sales_facts
UNION ALL
SELECT 'rep_name_null', count(*), count(*) - count(rep_name) FROM reps_facts
UNION ALL
SELECT 'rep_amount_null', count(*), count(*) - count(total_sales_amount) FROM reps_facts
"""


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly sales against the totals of both fact tables."""
    data = Dataset(spark, data_dir)
    inputs = (data.sales, data.products)
    return sales.reconcile(*inputs, facts.sales_facts(*inputs), facts.rep_days(*inputs))


RECONCILIATION_SQL = f"""
WITH {FACTS_CTES}
SELECT year, count(*) AS sale_count, count(*) - count(amount) AS unpriced_sales,
    CAST(sum(qty) AS BIGINT) AS units, sum(amount) AS exact_amount,
    (SELECT {round_to_cents("sum(total_amount)")} FROM sales_facts f WHERE f.year = priced.year)
        AS sales_facts_amount,
    (SELECT {round_to_cents("sum(total_sales_amount)")} FROM reps_facts f WHERE f.year = priced.year)
        AS reps_facts_amount
FROM priced GROUP BY year
"""


def repeated_txn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction IDs loaded more than once, as exact duplicates or conflicting versions."""
    return sales.find_duplicate_txns(Dataset(spark, data_dir).sales)


DUPLICATE_TXNS_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY {SALE_COLUMNS} ORDER BY sale_id) > 1 AS is_copy
    FROM stored_sales WHERE txn_id IS NOT NULL
)
SELECT txn_id, count(*) AS row_count, count(*) FILTER (NOT is_copy) AS versions,
    min(sale_id) AS first_sale_id,
    CAST(coalesce(sum(qty) FILTER (is_copy), 0) AS BIGINT) AS copied_units
FROM marked GROUP BY txn_id HAVING count(*) > 1
"""


def unusual_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with outlier quantities, using each product's median absolute deviation."""
    return sales.find_quantity_outliers(Dataset(spark, data_dir).sales)


QUANTITY_OUTLIERS_SQL = """
WITH centred AS (
    SELECT sale_id, product_name, qty,
        quantile_disc(qty, 0.5) OVER (PARTITION BY product_name) AS median_qty
    FROM stored_sales WHERE product_name IS NOT NULL AND qty IS NOT NULL
),
deviating AS (SELECT *, abs(CAST(qty AS BIGINT) - median_qty) AS deviation FROM centred)
SELECT sale_id, product_name, qty, median_qty,
    quantile_disc(deviation, 0.5) OVER (PARTITION BY product_name) AS median_deviation
FROM deviating QUALIFY median_deviation > 0 AND deviation > 10 * median_deviation
"""


def returns_with_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match daily returns per customer and product to the latest purchase as of the return date."""
    return sales.returns_with_purchase(Dataset(spark, data_dir).sales)


RETURNS_WITH_PURCHASE_SQL = """
WITH days AS (
    SELECT customer_name, product_name, sale_date, qty < 0 AS is_return,
        CAST(abs(sum(qty)) AS BIGINT) AS units
    FROM stored_sales
    WHERE qty <> 0 AND (customer_name || product_name) IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT r.customer_name, r.product_name, r.sale_date AS return_date, r.units AS returned_units,
    p.sale_date AS purchase_date, p.units AS bought_units
FROM (FROM days WHERE is_return) r
ASOF LEFT JOIN (FROM days WHERE NOT is_return) p USING (customer_name, product_name, sale_date)
"""


def sales_before_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reps with sales dated before their hire date."""
    data = Dataset(spark, data_dir)
    return sales.sales_before_hire(data.sales, data.reps)


SALES_BEFORE_HIRE_SQL = """
SELECT rep_id, hire_date, min(sale_date) AS first_sale, count(*) AS sale_count,
    CAST(sum(qty) AS BIGINT) AS total_units
FROM stored_sales JOIN stored_reps USING (rep_id) WHERE sale_date < hire_date GROUP BY ALL
"""


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected transactions by file, reason and field, with their share of the file."""
    return feeds.summarize_rejects(
        records.parse_txns(Dataset(spark, data_dir).txn_records)
    )


REJECT_SUMMARY_SQL = f"""
WITH {TXNS_CTES},
files AS (SELECT file_name, count(*) AS n FROM txn_records GROUP BY ALL),
incomplete AS (
    SELECT DISTINCT file_name, record_no, 'missing_field' AS reason FROM txn_records
    WHERE (txn_id || rep_id || customer_name || country || sale_date || product_name || unitcost
        || qty) IS NULL
)
SELECT file_name, coalesce(reason, 'bad_value') AS reason, reject_reason AS bad_field,
    count(*) AS record_count, min(record_no) AS first_record, count(*) / min(n) AS file_share
FROM judged_txns JOIN files USING (file_name) LEFT JOIN incomplete USING (file_name, record_no)
WHERE reject_reason IS NOT NULL GROUP BY ALL
"""


def find_missing_txn_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between valid transaction IDs, with counts of rejected and unseen IDs."""
    return feeds.find_missing_id_ranges(
        records.parse_txns(Dataset(spark, data_dir).txn_records)
    )


MISSING_ID_RANGES_SQL = f"""
WITH {TXNS_CTES},
neighbours AS (
    SELECT CAST(txn_id AS HUGEINT) AS high, lag(txn_id) OVER (ORDER BY txn_id) AS low
    FROM (SELECT DISTINCT txn_id FROM txns)
)
SELECT low + 1 AS first_missing, CAST(high - 1 AS BIGINT) AS last_missing,
    count(DISTINCT txn_id) AS rejected_ids,
    CAST(high - low - 1 - count(DISTINCT txn_id) AS DECIMAL(20,0)) AS unseen_ids
FROM neighbours LEFT JOIN typed_txns ON txn_id > low AND txn_id < high
WHERE high - low > 1 GROUP BY low, high
"""


def profile_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null count, cardinality, skew and range for every column of the stored tables."""
    data = Dataset(spark, data_dir)
    return profile.profile_columns({name: data.read(name) for name in _STORED_TABLES})


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    numeric_expr = "NULL" if data_type in ("string", "date", "boolean") else column
    finite_expr = f"CASE WHEN isfinite(CAST({numeric_expr} AS DOUBLE)) THEN CAST({numeric_expr} AS DOUBLE) END"
    date_expr = f"CAST({column if data_type == 'date' else 'NULL'} AS DATE)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
    (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column}))
        AS top_count,
    min({finite_expr}) AS min_number, max({finite_expr}) AS max_number,
    min({date_expr}) AS min_date, max({date_expr}) AS max_date,
    CAST(max({f"length({column})" if data_type == "string" else "NULL"}) AS INTEGER) AS max_length
FROM {table}
"""


COLUMN_PROFILES_SQL = "UNION ALL".join(
    _column_profile_sql(table, *column_def)
    for table in _STORED_TABLES
    for column_def in TABLES[table].items()
)


def lookalike_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new product names in the feed that match a stored product after normalization."""
    data = Dataset(spark, data_dir)
    return feeds.find_near_duplicate_products(
        records.parse_valid_txns(data.txn_records), data.products
    )


_NORMALIZED_NAME_EXPR = (
    "regexp_replace(trim(lower(nfc_normalize(product_name)), ' '), ' +', ' ', 'g')"
)
NEAR_DUPLICATE_PRODUCTS_SQL = f"""
WITH {TXNS_CTES},
unseen AS (
    SELECT product_name, count(*) AS record_count, {_NORMALIZED_NAME_EXPR} AS spelling
    FROM txns ANTI JOIN stored_products USING (product_name) GROUP BY ALL
),
known AS (
    SELECT {_NORMALIZED_NAME_EXPR} AS spelling, min(product_id) AS stored_id,
        arg_min(product_name, product_id) AS stored_name
    FROM stored_products GROUP BY ALL
)
SELECT product_name, record_count, stored_id, stored_name FROM unseen JOIN known USING (spelling)
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and the number of transactions from earlier years by month received."""
    return feeds.summarize_late_arrivals(Dataset(spark, data_dir).txn_records)


LATE_ARRIVALS_SQL = f"""
WITH {TXNS_CTES},
delayed AS (
    SELECT *, CAST(CAST(received_at AS DATE) - sale_date AS INTEGER) AS delay
    FROM typed_txns WHERE sale_date IS NOT NULL
)
SELECT CAST(date_trunc('month', received_at) AS DATE) AS received_month, count(*) AS record_count,
    count(*) FILTER (delay > 30) AS late_count,
    count(*) FILTER (year(sale_date) < year(received_at)) AS earlier_year_count,
    quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay
FROM delayed GROUP BY ALL
"""


def first_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's revenue at its first-seen price with its invoiced revenue."""
    return feeds.first_price_gap(
        records.parse_valid_txns(Dataset(spark, data_dir).txn_records)
    )


FIRST_PRICE_GAP_SQL = f"""
WITH {TXNS_CTES}
SELECT product_name, f.unitcost AS first_price, min(t.unitcost) AS min_price,
    max(t.unitcost) AS max_price, count(DISTINCT t.unitcost) AS price_count,
    sum(CAST(f.unitcost AS DECIMAL(38,6)) * t.qty) AS booked_revenue,
    sum(CAST(t.unitcost AS DECIMAL(38,6)) * t.qty) AS invoiced_revenue,
    invoiced_revenue - booked_revenue AS revenue_gap
FROM txns t JOIN first_of_product f USING (product_name) GROUP BY product_name, f.unitcost
"""


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with sales in a country other than their stored country."""
    data = Dataset(spark, data_dir)
    return customers.find_country_conflicts(data.sales, data.customers)


COUNTRY_CONFLICTS_SQL = """
WITH booked AS (
    SELECT customer_id, c.country AS stored_country, s.country,
        count(*) OVER (PARTITION BY customer_id, s.country) AS in_country
    FROM stored_sales s JOIN stored_customers c USING (customer_name) WHERE s.country IS NOT NULL
)
SELECT customer_id, stored_country,
    first(country ORDER BY in_country DESC, country) AS main_country, count(*) AS sale_count,
    count(*) FILTER (country IS DISTINCT FROM stored_country) AS conflicting_sales,
    count(DISTINCT country) AS country_count
FROM booked GROUP BY ALL HAVING conflicting_sales > 0
"""


def customer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records whose names are spelling variants of the same customer."""
    return customers.cluster_customer_names(Dataset(spark, data_dir).customers)
