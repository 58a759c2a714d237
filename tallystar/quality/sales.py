"""Anomaly checks on stored sales, and reconciliation of the fact tables against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.functions.money import round_to_cents
from tallystar.operators.joins import join_as_of_day
from tallystar.operators.medians import exact_median
from tallystar.plans.facts import priced
from tallystar.sources.scratch import checkpointed, materialized


def reconcile(
    sales: DataFrame, products: DataFrame, sales_facts: DataFrame, reps_facts: DataFrame
) -> DataFrame:
    """Compare yearly sales totals with both fact tables. They should differ only by rounding.

    Sales without a date are excluded from the facts and reported under a null year.
    """
    report = (
        priced(sales, products)
        .groupBy(F.year("sale_date").alias("year"))
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if(F.isnull("amount")).alias("unpriced_sales"),
            F.sum("qty").alias("units"),
            F.sum("amount").cast(schemas.EXACT_AMOUNT).alias("exact_amount"),
        )
    )
    for facts, amount_column, alias in [
        (sales_facts, "total_amount", "sales_facts_amount"),
        (reps_facts, "total_sales_amount", "reps_facts_amount"),
    ]:
        totals = facts.groupBy("year").agg(
            round_to_cents(F.sum(amount_column)).alias(alias)
        )
        report = report.join(totals, "year", "full")
    return report


def find_duplicate_txns(sales: DataFrame) -> DataFrame:
    """Find transaction ids that were loaded more than once.

    ``versions`` counts an id's distinct records; ``copied_units`` is the extra quantity added by
    exact duplicates.
    """
    content_columns = schemas.drop_columns(schemas.STAGED_SALES, "sale_id")
    versions = (
        sales.where(F.col("txn_id").isNotNull())
        .groupBy(*content_columns)
        .agg(F.count("*").alias("rows"), F.min("sale_id").alias("first_sale_id"))
    )
    duplicate_units = F.sum((F.col("rows") - 1) * F.coalesce("qty", F.lit(0)))
    return (
        versions.groupBy("txn_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first_sale_id").alias("first_sale_id"),
            duplicate_units.alias("copied_units"),
        )
        .where(F.col("row_count") > 1)
    )


def find_quantity_outliers(sales: DataFrame, mad_threshold: int = 10) -> DataFrame:
    """Find sales whose quantity is more than ``mad_threshold`` MADs from the product's median.

    Unlike the mean, the median and median absolute deviation (MAD) are robust to the outliers being
    detected. Products with a MAD of 0 have no usable scale and are skipped.
    """
    sales = sales.select("sale_id", "product_name", "qty").dropna()
    deviation = F.abs(F.col("qty").cast("bigint") - F.col("median_qty"))

    qty_counts = checkpointed(sales.groupBy("product_name", "qty").count())
    medians = materialized(
        exact_median(qty_counts, "product_name", "qty", "median_qty")
    )
    deviations = qty_counts.join(medians, "product_name").withColumn(
        "deviation", deviation
    )
    mads = exact_median(deviations, "product_name", "deviation", "median_deviation")
    stats = materialized(
        medians.join(mads, "product_name").where(F.col("median_deviation") > 0)
    )
    return (
        sales.join(stats, "product_name")
        .where(deviation > mad_threshold * F.col("median_deviation"))
        .select("sale_id", "product_name", "qty", "median_qty", "median_deviation")
    )


def returns_with_purchase(sales: DataFrame) -> DataFrame:
    """As-of join daily returns to the customer's latest purchase of the product up to that day.

    Equal quantities a day apart suggest a reversed data entry error; a return without a purchase
    suggests a missing delivery or a misspelt name.
    """
    join_keys = ["customer_name", "product_name"]
    qty = F.col("qty")
    non_null_sales = sales.select(*join_keys, "sale_date", qty).dropna()
    returns = non_null_sales.where(qty < 0).groupBy(*join_keys, "sale_date")
    purchases = non_null_sales.where(qty > 0).groupBy(*join_keys, "sale_date")
    matched = join_as_of_day(
        returns.agg((-F.sum(qty)).alias("returned_units")),
        purchases.agg(
            F.col("sale_date").alias("purchase_date"), F.sum(qty).alias("bought_units")
        ),
        join_keys,
        "sale_date",
    )
    return matched.withColumnRenamed("sale_date", "return_date")


def sales_before_hire(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Find reps who are credited, and so paid commission, for sales before their hire date."""
    return (
        sales.groupBy("rep_id", "sale_date")
        .agg(F.count("*").alias("sales"), F.sum("qty").alias("units"))
        .join(reps, "rep_id")
        .where(F.col("sale_date") < F.col("hire_date"))
        .groupBy("rep_id", "hire_date")
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.sum("sales").alias("sale_count"),
            F.sum("units").alias("total_units"),
        )
    )
