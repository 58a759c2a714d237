"""Shared CTEs and expression builders for the DuckDB reference queries."""


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses ``expr`` as an integer, yielding NULL if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
        f" THEN TRY_CAST(trim({expr}) AS {data_type}) END"
    )


def parse_decimal(expr: str) -> str:
    """Return SQL that parses ``expr`` as a decimal with no exponent, yielding NULL if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+([.][0-9]+)? *')"
        f" THEN TRY_CAST(trim({expr}) AS DECIMAL(18,6)) END"
    )


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds ``amount`` to cents."""
    return f"CAST(round({amount}, 2) AS DECIMAL(18,2))"


def mean_cents(total: str, count: str) -> str:
    """Return SQL for an exact mean rounded to cents.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    abs_total_micros = f"CAST(abs({total}) * 1000000 AS HUGEINT)"
    abs_mean_cents = (
        f"({abs_total_micros} + 5000 * {count}) // nullif(10000 * {count}, 0)"
    )
    return round_to_cents(
        f"CAST(sign({total}) * ({abs_mean_cents}) AS DECIMAL(30,0)) * 0.01"
    )


def date_id(date_expr: str) -> str:
    """Return SQL that converts ``date_expr`` to an integer yyyymmdd date key."""
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS INTEGER)"


TXNS_CTES = f"""
typed_txns AS (
    SELECT * REPLACE (
        {parse_integer("txn_id")} AS txn_id,
        {parse_integer("rep_id")} AS rep_id,
        {parse_integer("qty", "INTEGER")} AS qty,
        {parse_decimal("unitcost")} AS unitcost,
        CASE WHEN regexp_full_match(sale_date, ' *[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} *')
              AND sale_date NOT LIKE '%/0000%'
             THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END AS sale_date)
    FROM txn_records
),
judged_txns AS (
    SELECT *,
        CASE WHEN txn_id IS NULL THEN 'txn_id' WHEN rep_id IS NULL THEN 'rep_id'
             WHEN customer_name IS NULL THEN 'customer_name' WHEN country IS NULL THEN 'country'
             WHEN sale_date IS NULL THEN 'sale_date' WHEN product_name IS NULL THEN 'product_name'
             WHEN unitcost IS NULL THEN 'unitcost' WHEN qty IS NULL THEN 'qty' END AS reject_reason
    FROM typed_txns
),
txns AS (
    SELECT * EXCLUDE (reject_reason), CAST(year(sale_date) AS INTEGER) AS year
    FROM judged_txns WHERE reject_reason IS NULL
),
first_of_product AS (
    SELECT * FROM txns
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY file_name, record_no) = 1
),
first_of_customer AS (
    SELECT * FROM txns
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY file_name, record_no) = 1
)"""

REP_FEED_CTES = f"""
coded_reps AS (
    SELECT *, {parse_integer("regexp_replace(rep_code, 'r', '')")} AS rep_id FROM rep_records
),
rep_feed AS (
    SELECT * EXCLUDE (rep_code) REPLACE (
        CASE WHEN regexp_full_match(hire_date, ' *[A-Za-z]{{3}} [0-9][0-9]? [0-9]{{4}} *')
              AND hire_date NOT LIKE '% 0000%'
             THEN CAST(try_strptime(trim(hire_date), '%b %d %Y') AS DATE) END AS hire_date,
        CAST({parse_decimal("regexp_replace(commission, '%', '')")} AS DOUBLE) / 100 AS commission,
        certified IS NOT NULL AS certified)
    FROM coded_reps
    WHERE rep_id IS NOT NULL
      AND (surname || first_name || phone || hire_date || commission || territory) IS NOT NULL
)"""

FACTS_CTES = f"""
priced AS (
    SELECT s.*, p.product_id, p.unitcost, CAST(p.unitcost AS DECIMAL(38,6)) * s.qty AS amount,
        CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter
    FROM stored_sales s LEFT JOIN stored_products p ON p.product_name = s.product_name
),
dated AS (SELECT * FROM priced WHERE sale_date IS NOT NULL),
sales_facts AS (
    SELECT {date_id("sale_date")} AS date_id, product_id, country,
        {round_to_cents("sum(amount)")} AS total_amount, CAST(sum(qty) AS BIGINT) AS total_units,
        year, quarter
    FROM dated GROUP BY ALL
),
product_facts AS (SELECT * FROM sales_facts JOIN stored_products USING (product_id)),
reps_facts AS (
    SELECT rep_id, first_name || ' ' || surname AS rep_name, {date_id("sale_date")} AS date_id,
        {round_to_cents("sum(amount)")} AS total_sales_amount,
        {mean_cents("sum(amount)", "count(amount)")} AS average_sales_amount,
        count(amount) AS txn_count, year, quarter, sale_date
    FROM dated LEFT JOIN stored_reps USING (rep_id) GROUP BY ALL
)"""

REVENUE = f"{round_to_cents('sum(total_amount)')} AS total_revenue"
UNITS = "CAST(sum(total_units) AS BIGINT) AS total_units"
SALE_COLUMNS = "txn_id, rep_id, customer_name, product_name, country, sale_date, qty"
REP_COLUMNS = (
    "rep_id, surname, first_name, phone, hire_date, commission, territory, certified"
)
