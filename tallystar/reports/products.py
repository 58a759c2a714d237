"""Revenue reports by product, country and time period, built from the sales facts.

Product-level reports exclude facts for unknown products. Facts are aggregated by product id before
joining the product dimension, which keeps the join small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import quarter_index, quarter_from_key
from tallystar.functions.money import share, round_to_cents


def top_by_revenue(
    sales_facts: DataFrame, product_dim: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue across all years, breaking ties by name."""
    top_products = (
        _product_totals(sales_facts, product_dim)
        .orderBy(*_revenue_desc_order())
        .limit(k)
    )
    # The window is unpartitioned, but only processes the top k rows.
    rank = F.row_number().over(Window.orderBy(*_revenue_desc_order()))
    return top_products.select(rank.alias("rank"), "product_name", "total_revenue")


def revenue_and_units_by_quarter(
    sales_facts: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Return revenue and units per product for each quarter with sales."""
    return _product_totals(sales_facts, product_dim, "year", _quarter())


def revenue_by_country(sales_facts: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Return revenue per product and country across all years."""
    return _product_totals(sales_facts, product_dim, "country").drop("total_units")


def country_revenue_by_quarter(sales_facts: DataFrame) -> DataFrame:
    """Return revenue and units per country and quarter. Units include unknown products."""
    return sales_facts.groupBy("country", "year", _quarter()).agg(
        *_total_aggregates("total_amount")
    )


def top_per_country(
    sales_facts: DataFrame, product_dim: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue per country and year, with their revenue share."""
    # Each window partition has one row per product, regardless of sales volume.
    country_year_window = Window.partitionBy("country", "year")
    revenue = F.col("total_revenue")
    return (
        _product_totals(sales_facts, product_dim, "country", "year")
        .where(revenue.isNotNull())
        .select(
            "country",
            "year",
            F.row_number()
            .over(country_year_window.orderBy(*_revenue_desc_order()))
            .alias("rank"),
            "product_name",
            revenue,
            share(revenue, F.sum(revenue).over(country_year_window)).alias(
                "revenue_share"
            ),
        )
        .where(F.col("rank") <= k)
    )


def quarter_growth(sales_facts: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth in each product's quarterly revenue.

    Growth is null unless the baseline quarter had positive revenue.
    """
    revenue = F.col("total_revenue")
    product_window = Window.partitionBy("product_name").orderBy(
        quarter_index(F.col("year"), F.col("quarter"))
    )

    def lag_revenue(quarters: int) -> Column:
        return F.max(revenue).over(product_window.rangeBetween(-quarters, -quarters))

    def compute_growth(baseline: Column) -> Column:
        return F.when(baseline > 0, share(revenue - baseline, baseline))

    return (
        revenue_and_units_by_quarter(sales_facts, product_dim)
        .where(revenue.isNotNull())
        .drop("total_units")
        .withColumns(
            {"previous_revenue": lag_revenue(1), "year_ago_revenue": lag_revenue(4)}
        )
        .withColumn("quarter_growth", compute_growth(F.col("previous_revenue")))
        .withColumn("year_growth", compute_growth(F.col("year_ago_revenue")))
    )


def revenue_by_currency(sales_facts: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Return yearly revenue by price currency. Other reports sum currencies without conversion."""
    return (
        sales_facts.groupBy("year", "product_id")
        .agg(*_total_aggregates("total_amount"))
        .join(product_dim.select("product_id", "currency"), "product_id")
        .groupBy("year", "currency")
        .agg(*_total_aggregates("total_revenue"), F.count("*").alias("product_count"))
    )


def sales_cube(sales_facts: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Build a cube of revenue and units by year, product and country.

    ``level`` is the grouping id: it adds 4, 2 and 1 when year, product and country respectively
    are rolled up, which distinguishes subtotals from null keys. Facts are pre-aggregated, so the
    cube's 8x expansion applies only to the finest-grain totals.
    """
    keys = ["year", "product_name", "country"]
    return (
        _product_totals(sales_facts, product_dim, "year", "country")
        .cube(*keys)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *_total_aggregates("total_revenue")
        )
        .select("level", *keys, "total_revenue", "total_units")
    )


def _product_totals(
    sales_facts: DataFrame, product_dim: DataFrame, *keys: Column | str
) -> DataFrame:
    totals = sales_facts.groupBy("product_id", *keys).agg(
        *_total_aggregates("total_amount")
    )
    totals_with_names = totals.join(
        product_dim.select("product_id", "product_name"), "product_id"
    )
    return totals_with_names.select("product_name", *totals.columns[1:])


def _total_aggregates(amount_column: str) -> list[Column]:
    return [
        round_to_cents(F.sum(amount_column)).alias("total_revenue"),
        F.sum("total_units").alias("total_units"),
    ]


def _quarter() -> Column:
    return quarter_from_key("date_id").alias("quarter")


def _revenue_desc_order() -> list[Column]:
    return [F.desc_nulls_last("total_revenue"), F.asc("product_name")]
