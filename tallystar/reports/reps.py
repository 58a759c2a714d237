"""Sales rep performance reports, built from the daily rep facts.

The facts have one row per rep and day, so the work per rep is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    month_index,
    month_from_key,
    month_start,
    quarter_from_key,
)
from tallystar.functions.money import (
    round_to_cents_or_zero,
    mean_rounded_to_cents,
    round_to_cents,
)
from tallystar.functions.names import full_name
from tallystar.operators.components import build_group_edges, with_component
from tallystar.operators.joins import join_null_safe, join_summary
from tallystar.operators.ordered import Ordered
from tallystar.schemas import PRICE
from tallystar.sources.scratch import checkpointed


def average_by_quarter(reps_facts: DataFrame) -> DataFrame:
    """Return total and average sales per rep and quarter, averaging over sales, not daily means."""
    total = F.sum("total_sales_amount")
    return reps_facts.groupBy("rep_id", "rep_name", "year", _quarter()).agg(
        round_to_cents(total).alias("total_sales"),
        mean_rounded_to_cents(total, F.sum("txn_count")).alias("average_sales"),
    )


def commission_by_quarter(reps_facts: DataFrame, reps: DataFrame) -> DataFrame:
    """Compute each stored rep's quarterly commission at their stored rate, net of returns."""
    rates = reps.select(
        "rep_id", F.col("commission").try_cast(PRICE).alias("commission_rate")
    )
    return (
        reps_facts.groupBy("rep_id", "year", _quarter())
        .agg(round_to_cents(F.sum("total_sales_amount")).alias("total_sales"))
        .join(rates, "rep_id")
        .withColumn(
            "commission_due",
            round_to_cents(F.col("total_sales") * F.col("commission_rate")),
        )
    )


def monthly_trend(reps_facts: DataFrame) -> DataFrame:
    """Return each rep's monthly revenue from their first to last sale, filling gaps with zero.

    ``year_to_date`` is the running total since January; ``trailing_revenue`` is a rolling
    three-month sum.
    """
    month, revenue = F.col("month"), F.col("revenue")
    rep_window = Window.partitionBy("rep_id").orderBy(month)
    ytd_window = Window.partitionBy("rep_id", F.floor(month / 12)).orderBy(month)
    active_months = (
        reps_facts.where(F.col("rep_id").isNotNull())
        .groupBy(
            "rep_id",
            month_index(F.col("year"), month_from_key("date_id")).alias("month"),
        )
        .agg(F.sum("total_sales_amount").alias("revenue"))
        .withColumn(
            "idle_months",
            F.coalesce(F.lead(month).over(rep_window) - month - 1, F.lit(0)),
        )
    )
    all_months = active_months.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "idle_months"))
    ).select(
        "rep_id",
        (month + F.col("later")).alias("month"),
        round_to_cents_or_zero(F.when(F.col("later") == 0, revenue)).alias("revenue"),
    )
    return all_months.select(
        "rep_id",
        month_start(month).alias("month_start"),
        revenue,
        round_to_cents(F.sum(revenue).over(ytd_window)).alias("year_to_date"),
        round_to_cents(F.sum(revenue).over(rep_window.rowsBetween(-2, 0))).alias(
            "trailing_revenue"
        ),
    )


def activity_by_weekday(reps_facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Return days with sales, active rep-days and revenue per year and weekday (1 = Monday)."""
    daily_totals = reps_facts.groupBy("date_id").agg(
        F.count("rep_id").alias("reps"), F.sum("total_sales_amount").alias("amount")
    )
    return (
        daily_totals.join(time_dim, "date_id")
        .groupBy("year", (F.weekday("date") + 1).alias("weekday"))
        .agg(
            F.count("*").alias("selling_days"),
            F.sum("reps").alias("rep_days"),
            round_to_cents(F.sum("amount")).alias("total_sales"),
        )
    )


def territory_ranking(reps_facts: DataFrame, reps: DataFrame, year: int) -> DataFrame:
    """Rank all stored reps within their territory by revenue in ``year``; ties share a rank.

    The data may be skewed: one territory can contain most reps, and most of them can tie at 0.
    The distinct totals are therefore ranked across range partitions and joined back to the reps.
    """
    yearly_sales = (
        reps_facts.where(F.col("year") == year)
        .groupBy("rep_id")
        .agg(F.sum("total_sales_amount").alias("total"), F.count("*").alias("days"))
    )
    totals = checkpointed(
        reps.join(yearly_sales, "rep_id", "left").select(
            "rep_id",
            full_name().alias("rep_name"),
            "territory",
            round_to_cents_or_zero(F.col("total")).alias("total_sales"),
            F.coalesce("days", F.lit(0)).alias("selling_days"),
        )
    )
    rank_keys = ["territory", "total_sales"]
    distinct_totals = (
        totals.groupBy(*rank_keys)
        .count()
        .withColumn("descending", -F.col("total_sales"))
    )
    ranks = (
        Ordered.by(checkpointed(distinct_totals), "territory", "descending")
        .running_sum("so_far", "count", within=["territory"])
        .rows.select(*rank_keys, (F.col("so_far") - F.col("count") + 1).alias("rank"))
    )
    return join_null_safe(totals, ranks, rank_keys)


def account_networks(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Find the connected components (networks) of reps linked by shared stored customers.

    A network is the smallest unit that can change territory without splitting an account. It is
    identified by its lowest rep id.
    """
    customer_rep_pairs = sales.select("customer_name", "rep_id").dropna().distinct()
    accounts = checkpointed(
        customer_rep_pairs.join(customers, "customer_name").select(
            "customer_id", "rep_id"
        )
    )
    edges = build_group_edges(accounts, ["customer_id"], "rep_id")
    # All of a customer's reps are in one network, so attribute the customer to only one of them.
    min_rep_per_customer = accounts.groupBy("customer_id").agg(
        F.min("rep_id").alias("rep_id")
    )
    customer_counts = (
        min_rep_per_customer.unionByName(
            accounts.select("rep_id"), allowMissingColumns=True
        )
        .groupBy("rep_id")
        .agg(F.count("customer_id").alias("customers"))
    )
    members = checkpointed(
        with_component(customer_counts, "rep_id", edges, "network_id")
    )
    network_sizes = members.groupBy("network_id").agg(
        F.count("*").alias("rep_count"), F.sum("customers").alias("customer_count")
    )
    return join_summary(members, network_sizes, ["network_id"]).select(
        "rep_id", *network_sizes.columns
    )


def _quarter() -> Column:
    return quarter_from_key("date_id").alias("quarter")
