"""Approximate queries based on sketches. Their reference SQL computes the exact values."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.queries.shared_sql import FACTS_CTES
from tallystar.reports import estimates
from tallystar.sources.dataset import Dataset
from tallystar.sources.scratch import resolve_output_folder
from tallystar.sources.table import Table


def approx_customer_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a sketch per product and year, then estimate distinct customers from the sketches."""
    sketches_table = Table(
        resolve_output_folder(spark, out) / "reach_sketches",
        estimates.REACH_SKETCHES_SCHEMA,
        "year",
    )
    sketches_table.replace(estimates.reach_sketches(Dataset(spark, data_dir).sales))
    return estimates.customer_reach(sketches_table.read())


EXACT_CUSTOMER_REACH_SQL = f"""
WITH {FACTS_CTES}
SELECT product_name, year, count(DISTINCT customer_name) AS customer_count
FROM dated WHERE product_name IS NOT NULL AND customer_name IS NOT NULL
GROUP BY product_name, ROLLUP (year)
"""


def approx_sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale amounts per country and year."""
    data = Dataset(spark, data_dir)
    return estimates.sale_amount_quantiles(data.sales, data.products)


SORTED_SALE_AMOUNTS_SQL = f"""
WITH {FACTS_CTES}
SELECT country, year, list(amount ORDER BY amount) AS amounts
FROM dated WHERE amount IS NOT NULL GROUP BY ALL
"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: products, customers and reps in at least 1% of sales rows."""
    key_columns = ["product_name", "customer_name", "rep_id"]
    return estimates.heavy_keys(Dataset(spark, data_dir).sales, key_columns)


EXACT_KEY_COUNTS_SQL = """
SELECT column_name, key_value, count(*) AS sale_count
FROM (SELECT product_name, customer_name, CAST(rep_id AS VARCHAR) AS rep_id FROM stored_sales)
UNPIVOT (key_value FOR column_name IN (product_name, customer_name, rep_id))
GROUP BY ALL
"""
