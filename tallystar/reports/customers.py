"""Customer revenue, retention and market basket reports. These read sales, not the fact tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import quarter_index
from tallystar.functions.money import round_to_cents_or_zero, share
from tallystar.operators.itemsets import find_frequent_itemsets
from tallystar.operators.ordered import Ordered
from tallystar.plans.facts import priced
from tallystar.plans.store import filter_dated_sales
from tallystar.sources.scratch import checkpointed


def lifetime_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate dated sales into revenue, sale count and first and last date per customer name."""
    return (
        priced(filter_dated_sales(sales), products)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            round_to_cents_or_zero(F.sum("amount")).alias("revenue"),
            F.count("*").alias("sale_count"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )


def get_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return dated sales of stored products with a customer name and ``qty > 0`` (no returns)."""
    purchases = filter_dated_sales(sales).where(
        (F.col("qty") > 0) & F.col("customer_name").isNotNull()
    )
    return purchases.join(products.select("product_name", "product_id"), "product_name")


def revenue_ranking(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank all stored customers by lifetime revenue, with the cumulative share of total revenue."""
    totals = checkpointed(
        customers.join(
            lifetime_totals(sales, products), "customer_name", "left"
        ).select(
            "customer_id",
            round_to_cents_or_zero(F.col("revenue")).alias("revenue"),
            F.coalesce("sale_count", F.lit(0)).alias("sale_count"),
            "first_sale",
            "last_sale",
        )
    )
    total_revenue = totals.select(F.sum("revenue")).scalar()
    return (
        Ordered.by(
            totals.withColumn("descending", -F.col("revenue")),
            "descending",
            "customer_id",
        )
        .number("rank")
        .running_sum("so_far", "revenue")
        .rows.select(
            "customer_id",
            "rank",
            *totals.columns[1:],
            share(F.col("so_far"), total_revenue).alias("cumulative_share"),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by the quarter of first purchase."""
    quarter = quarter_index(F.col("year"), F.quarter("sale_date"))
    cohort = F.col("cohort")
    active_customers = F.col("active_customers")
    # The whole cohort is active in its first quarter, so the maximum count is the cohort size.
    cohort_size = F.max(active_customers).over(Window.partitionBy(cohort))
    return (
        filter_dated_sales(sales)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.collect_set(quarter).alias("quarters"))
        .select(
            F.array_min("quarters").alias("cohort"),
            F.explode("quarters").alias("quarter"),
        )
        .groupBy(cohort, "quarter")
        .agg(F.count("*").alias("active_customers"))
        .select(
            F.floor(cohort / 4).cast("int").alias("cohort_year"),
            (F.pmod(cohort, F.lit(4)) + 1).alias("cohort_quarter"),
            (F.col("quarter") - cohort).alias("quarters_since"),
            active_customers,
            cohort_size.alias("cohort_size"),
            (active_customers / cohort_size).alias("retention"),
        )
    )


def frequent_product_sets(
    sales: DataFrame,
    products: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    support_denominator: int = 10_000,
) -> DataFrame:
    """Find frequent itemsets of two or more products bought by a customer on the same day.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_denominator``.
    """
    baskets = checkpointed(
        get_purchases(sales, products)
        .groupBy("customer_name", "sale_date")
        .agg(F.sort_array(F.collect_set("product_id")).alias("items"))
        .groupBy("items")
        .count()
    )
    total_baskets = baskets.agg(F.sum("count")).collect()[0][0] or 0
    min_count = max(min_baskets, -(-total_baskets // support_denominator))
    return (
        find_frequent_itemsets(baskets, min_count, max_size)
        .where(F.size("items") > 1)
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias(
                "product_ids"
            ),
            F.size("items").alias("set_size"),
            F.col("count").alias("basket_count"),
            share(F.col("count"), F.lit(total_baskets)).alias("support"),
        )
    )
