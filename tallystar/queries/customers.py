"""Queries for customer revenue, retention and purchase patterns."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.queries.shared_sql import FACTS_CTES, round_to_cents
from tallystar.reports import customers
from tallystar.sources.dataset import Dataset


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored customers by lifetime revenue, with the cumulative share of total revenue."""
    data = Dataset(spark, data_dir)
    return customers.revenue_ranking(data.sales, data.products, data.customers)


CUSTOMER_RANKING_SQL = f"""
WITH {FACTS_CTES},
totals AS (
    SELECT customer_id, {round_to_cents("coalesce(sum(amount), 0)")} AS revenue,
        count(sale_id) AS sale_count, min(sale_date) AS first_sale, max(sale_date) AS last_sale
    FROM stored_customers LEFT JOIN dated USING (customer_name) GROUP BY customer_id
)
SELECT customer_id, row_number() OVER best AS rank, revenue, sale_count, first_sale, last_sale,
    CAST(sum(revenue) OVER best AS DOUBLE) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM totals WINDOW best AS (ORDER BY revenue DESC, customer_id)
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by quarter of first purchase."""
    return customers.cohort_retention(Dataset(spark, data_dir).sales)


COHORT_RETENTION_SQL = f"""
WITH {FACTS_CTES},
cohorts AS (
    SELECT customer_name, date_trunc('quarter', min(sale_date)) AS cohort,
        count(*) OVER (PARTITION BY date_trunc('quarter', min(sale_date))) AS cohort_size
    FROM dated WHERE customer_name IS NOT NULL GROUP BY customer_name
),
activity AS (
    SELECT CAST(year(cohort) AS INTEGER) AS cohort_year,
        CAST(quarter(cohort) AS INTEGER) AS cohort_quarter,
        CAST(date_diff('quarter', cohort, sale_date) AS INTEGER) AS quarters_since,
        count(DISTINCT customer_name) AS active_customers, cohort_size
    FROM dated JOIN cohorts USING (customer_name) GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention FROM activity
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products, with one basket per customer and day."""
    data = Dataset(spark, data_dir)
    return customers.frequent_product_sets(data.sales, data.products)


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {FACTS_CTES},
lines AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_name, sale_date) AS basket, product_id
    FROM dated WHERE customer_name IS NOT NULL AND product_id IS NOT NULL AND qty > 0
),
subsets AS (
    SELECT basket, CAST(product_id AS VARCHAR) AS product_ids, 1 AS set_size, product_id AS highest
    FROM lines
    UNION ALL
    SELECT basket, product_ids || ',' || product_id, set_size + 1, product_id
    FROM subsets JOIN lines USING (basket) WHERE product_id > highest AND set_size < 4
)
SELECT product_ids, set_size, count(*) AS basket_count,
    count(*) / (SELECT max(basket) FROM lines) AS support
FROM subsets WHERE set_size > 1 GROUP BY product_ids, set_size
HAVING count(*) >= 3 AND count(*) * 10000 >= (SELECT max(basket) FROM lines)
"""
