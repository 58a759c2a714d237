"""Build the star schema's fact tables, before surrogate keys are assigned.

Every dated sale is counted, including duplicates, and joins never drop one: a sale of an unknown
product has units but a null amount, and a sale by an unknown rep has a null rep name. Amounts are
summed exactly per fact row and rounded to cents once. Currencies are not converted.

No broadcast hints are used. Spark broadcasts a side automatically when it is small enough, and
otherwise splits the skewed partitions of a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import date_key
from tallystar.functions.money import line_amount, mean_rounded_to_cents, round_to_cents
from tallystar.functions.names import full_name
from tallystar.plans.store import filter_dated_sales
from tallystar.schemas import EXACT_AMOUNT


def priced(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the stored ``product_id`` and ``unitcost``, and the exact ``amount`` at that price."""
    prices = products.select("product_name", "product_id", "unitcost")
    priced_sales = sales.drop("unitcost").join(prices, "product_name", "left")
    return priced_sales.withColumn("amount", line_amount())


def sales_facts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue and units by day, product and the country recorded on the sale."""
    # Each product has one price, so sum the integer quantities and multiply once per group.
    daily_sales = (
        priced(filter_dated_sales(sales), products)
        .groupBy("sale_date", "product_id", "unitcost", "country")
        .agg(F.sum("qty").alias("total_units"))
    )
    daily_revenue = daily_sales.withColumn(
        "total_amount", round_to_cents(line_amount("total_units"))
    )
    return _with_calendar_keys(daily_revenue.drop("unitcost"))


def rep_days(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the total, mean and count of non-null sale amounts per rep and day."""
    total_amount = F.sum("amount")
    txn_count = F.count("amount")
    daily_sales = (
        priced(filter_dated_sales(sales), products)
        .groupBy("rep_id", "sale_date")
        .agg(
            round_to_cents(total_amount).alias("total_sales_amount"),
            mean_rounded_to_cents(total_amount, txn_count).alias(
                "average_sales_amount"
            ),
            txn_count.alias("txn_count"),
        )
    )
    return _with_calendar_keys(daily_sales)


def with_rep_name(df: DataFrame, reps: DataFrame) -> DataFrame:
    """Add ``rep_name`` by left joining ``reps`` on ``rep_id``."""
    return df.join(
        reps.select("rep_id", full_name().alias("rep_name")), "rep_id", "left"
    )


def reps_facts(sales: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Return :func:`rep_days` with the rep's name, joined after aggregating by rep and day."""
    return with_rep_name(rep_days(sales, products), reps)


def build_territory_facts(
    sales: DataFrame, products: DataFrame, reps: DataFrame
) -> DataFrame:
    """Aggregate revenue, units and active rep count by day and the rep's stored territory."""
    daily_rep_sales = (
        priced(filter_dated_sales(sales), products)
        .groupBy("rep_id", "sale_date")
        .agg(F.sum("amount").alias("amount"), F.sum("qty").alias("units"))
    )
    daily_territory_sales = (
        daily_rep_sales.join(reps.select("rep_id", "territory"), "rep_id", "left")
        .groupBy("territory", "sale_date")
        .agg(
            round_to_cents(F.sum("amount")).alias("total_amount"),
            F.sum("units").alias("total_units"),
            F.count("rep_id").alias("active_reps"),
        )
    )
    return _with_calendar_keys(daily_territory_sales)


def build_wide_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame, reps: DataFrame
) -> DataFrame:
    """Denormalize all sales, dated or not, with dimension keys, rep name, territory and amount."""
    rep_details = reps.select("rep_id", full_name().alias("rep_name"), "territory")
    return (
        priced(sales, products)
        .join(customers.select("customer_name", "customer_id"), "customer_name", "left")
        .join(rep_details, "rep_id", "left")
        .select(
            "sale_id",
            date_key("sale_date").alias("date_id"),
            "product_id",
            "customer_id",
            "rep_name",
            "territory",
            "qty",
            "unitcost",
            F.col("amount").cast(EXACT_AMOUNT),
        )
    )


def _with_calendar_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"date_id": date_key("sale_date"), "year": F.year("sale_date")}
    )
