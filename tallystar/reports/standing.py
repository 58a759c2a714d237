"""The three standard reports that run after every warehouse load.

Each filters the facts on their partition column, ``year``, so partition pruning limits the scan of
a persisted star schema to one year.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import quarter_from_key
from tallystar.functions.money import round_to_cents
from tallystar.operators.unions import stack_labelled


@dataclass(frozen=True)
class Questions:
    """Filter parameters for the standard reports."""

    product: str = "Quorvexanil"
    revenue_year: int = 2023
    top_rep_year: int = 2022
    country: str = "Brazil"
    units_year: int = 2022


def product_quarterly_revenue(
    sales_facts: DataFrame, product_dim: DataFrame, product: str, year: int
) -> DataFrame:
    """Return a product's revenue for each quarter of ``year`` with sales, ordered by quarter."""
    return (
        _filter_product_facts(sales_facts, product_dim, product, year)
        .groupBy(quarter_from_key("date_id").alias("quarter"))
        .agg(round_to_cents(F.sum("total_amount")).alias("total_amount_sold"))
        .orderBy("quarter")
    )


def top_rep_of_year(reps_facts: DataFrame, year: int) -> DataFrame:
    """Return the rep name with the highest revenue in ``year``, breaking ties by name.

    Reps with the same name are aggregated together.
    """
    return (
        reps_facts.where((F.col("year") == year) & F.col("rep_name").isNotNull())
        .groupBy("rep_name")
        .agg(round_to_cents(F.sum("total_sales_amount")).alias("total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), "rep_name")
        .limit(1)
    )


def product_units_in_country(
    sales_facts: DataFrame,
    product_dim: DataFrame,
    product: str,
    country: str,
    year: int,
) -> DataFrame:
    """Return one row with a product's units sold in a country and year (null if no sales match)."""
    return (
        _filter_product_facts(sales_facts, product_dim, product, year)
        .where(F.col("country") == country)
        .agg(F.sum("total_units").alias("total_units_sold"))
    )


def build_answers(
    sales_facts: DataFrame,
    reps_facts: DataFrame,
    product_dim: DataFrame,
    params: Questions,
) -> DataFrame:
    """Union the three reports into a table of ``question``, ``label``, ``amount`` and ``units``."""
    revenue = product_quarterly_revenue(
        sales_facts, product_dim, params.product, params.revenue_year
    )
    top_rep = top_rep_of_year(reps_facts, params.top_rep_year)
    units = product_units_in_country(
        sales_facts, product_dim, params.product, params.country, params.units_year
    )
    return stack_labelled(
        "question",
        {
            "quarter_revenue": revenue.select(
                F.col("quarter").cast("string").alias("label"),
                F.col("total_amount_sold").alias("amount"),
            ),
            "top_rep": top_rep.toDF("label", "amount"),
            "country_units": units.toDF("units").withColumn(
                "label", F.lit(params.country)
            ),
        },
    )


def _filter_product_facts(
    sales_facts: DataFrame, product_dim: DataFrame, product: str, year: int
) -> DataFrame:
    matching_products = product_dim.where(F.col("product_name") == product)
    return sales_facts.where(F.col("year") == year).join(
        matching_products, "product_id", "left_semi"
    )
