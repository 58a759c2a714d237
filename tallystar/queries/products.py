"""Product and country queries. Facts are computed on the fly and not written to storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.plans.facts import sales_facts
from tallystar.plans.store import filter_by_year
from tallystar.queries.shared_sql import FACTS_CTES, REVENUE, UNITS, round_to_cents
from tallystar.reports import drill_down, products, standing
from tallystar.reports.standing import Questions
from tallystar.sources.dataset import Dataset


def product_quarterly_revenue(
    spark: SparkSession,
    data_dir: str,
    product: str = Questions.product,
    year: int = Questions.revenue_year,
) -> DataFrame:
    """Return quarterly revenue for the given product and year."""
    data = Dataset(spark, data_dir)
    sales = filter_by_year(data.sales, year).where(F.col("product_name") == product)
    daily_facts = sales_facts(sales, data.products)
    return standing.product_quarterly_revenue(daily_facts, data.products, product, year)


PRODUCT_QUARTERLY_REVENUE_SQL = f"""
WITH {FACTS_CTES}
SELECT quarter, {round_to_cents("sum(total_amount)")} AS total_amount_sold
FROM product_facts WHERE product_name = 'Quorvexanil' AND year = 2023
GROUP BY quarter ORDER BY quarter
"""


def product_units_in_country(
    spark: SparkSession,
    data_dir: str,
    product: str = Questions.product,
    country: str = Questions.country,
    year: int = Questions.units_year,
) -> DataFrame:
    """Return total units sold for the given product, country and year."""
    data = Dataset(spark, data_dir)
    sales = filter_by_year(data.sales, year).where(F.col("product_name") == product)
    daily_facts = sales_facts(sales, data.products)
    return standing.product_units_in_country(
        daily_facts, data.products, product, country, year
    )


PRODUCT_UNITS_IN_COUNTRY_SQL = f"""
WITH {FACTS_CTES}
SELECT CAST(sum(total_units) AS BIGINT) AS total_units_sold
FROM product_facts WHERE product_name = 'Quorvexanil' AND country = 'Brazil' AND year = 2022
"""


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue across all years."""
    return products.top_by_revenue(*_load_facts_and_products(spark, data_dir), k)


TOP_PRODUCTS_SQL = f"""
WITH {FACTS_CTES}, totals AS (SELECT product_name, {REVENUE} FROM product_facts GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name) AS INTEGER)
    AS rank, *
FROM totals QUALIFY rank <= 5
"""


def product_revenue_units_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units by product and quarter."""
    return products.revenue_and_units_by_quarter(
        *_load_facts_and_products(spark, data_dir)
    )


PRODUCT_QUARTERS_SQL = f"""
WITH {FACTS_CTES} SELECT product_name, year, quarter, {REVENUE}, {UNITS} FROM product_facts GROUP BY ALL
"""


def product_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product and country across all years."""
    return products.revenue_by_country(*_load_facts_and_products(spark, data_dir))


PRODUCT_COUNTRIES_SQL = f"""
WITH {FACTS_CTES} SELECT product_name, country, {REVENUE} FROM product_facts GROUP BY ALL
"""


def country_revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units by country and quarter."""
    daily_facts, _ = _load_facts_and_products(spark, data_dir)
    return products.country_revenue_by_quarter(daily_facts)


COUNTRY_QUARTERS_SQL = f"""
WITH {FACTS_CTES} SELECT country, year, quarter, {REVENUE}, {UNITS} FROM sales_facts GROUP BY ALL
"""


def top_products_per_country(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue per country and year, with their revenue share."""
    return products.top_per_country(*_load_facts_and_products(spark, data_dir), k)


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
WITH {FACTS_CTES},
totals AS (
    SELECT country, year, product_name, {REVENUE}
    FROM product_facts WHERE total_amount IS NOT NULL GROUP BY ALL
)
SELECT country, year,
    CAST(row_number() OVER (market ORDER BY total_revenue DESC, product_name) AS INTEGER) AS rank,
    product_name, total_revenue,
    CAST(total_revenue AS DOUBLE) / nullif(sum(total_revenue) OVER market, 0) AS revenue_share
FROM totals WINDOW market AS (PARTITION BY country, year) QUALIFY rank <= 5
"""


def product_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year revenue growth by product and quarter."""
    return products.quarter_growth(*_load_facts_and_products(spark, data_dir))


QUARTER_GROWTH_SQL = f"""
WITH {FACTS_CTES},
totals AS (
    SELECT product_name, year, quarter, year * 4 + quarter AS n, {REVENUE}
    FROM product_facts WHERE total_amount IS NOT NULL GROUP BY ALL
)
SELECT t.product_name, t.year, t.quarter, t.total_revenue,
    q.total_revenue AS previous_revenue, y.total_revenue AS year_ago_revenue,
    CASE WHEN q.total_revenue > 0
         THEN CAST(t.total_revenue - q.total_revenue AS DOUBLE) / q.total_revenue END
        AS quarter_growth,
    CASE WHEN y.total_revenue > 0
         THEN CAST(t.total_revenue - y.total_revenue AS DOUBLE) / y.total_revenue END
        AS year_growth
FROM totals t
LEFT JOIN totals q ON q.product_name = t.product_name AND q.n = t.n - 1
LEFT JOIN totals y ON y.product_name = t.product_name AND y.n = t.n - 4
"""


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year and product currency."""
    return products.revenue_by_currency(*_load_facts_and_products(spark, data_dir))


REVENUE_BY_CURRENCY_SQL = f"""
WITH {FACTS_CTES}
SELECT year, currency, {REVENUE}, {UNITS}, count(DISTINCT product_id) AS product_count
FROM product_facts GROUP BY ALL
"""


def find_sales(
    spark: SparkSession,
    data_dir: str,
    year: int = Questions.units_year,
    country: str = Questions.country,
    product_pattern: str = f"%{Questions.product}%",
) -> DataFrame:
    """Filter sales by year, country and product name pattern, and number the rows by date."""
    return drill_down.find_sales(
        Dataset(spark, data_dir).sales, year, country, product_pattern
    )


FOUND_SALES_SQL = """
SELECT row_number() OVER (ORDER BY sale_date, sale_id) AS line_no, sale_id, txn_id,
    strftime(sale_date, '%Y-%m-%d') AS iso_date, rep_id, customer_name, product_name, qty
FROM stored_sales
WHERE year(sale_date) = 2022 AND country = 'Brazil' AND contains(product_name, 'Quorvexanil')
"""


def _load_facts_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = Dataset(spark, data_dir)
    return sales_facts(data.sales, data.products), data.products
