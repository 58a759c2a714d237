"""Run predefined reports against an existing store and star schema without rebuilding either."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.star import Star
from tallystar.plans.store import Store
from tallystar.quality import customers as customer_checks
from tallystar.quality import profile, rules
from tallystar.quality import sales as sales_checks
from tallystar.reports import customers, products, reps, standing
from tallystar.reports.standing import Questions
from tallystar.sources.filesystem import Location


@dataclass(frozen=True)
class Snapshot:
    """A consistent snapshot of the warehouse tables, plus the report parameters."""

    sales: DataFrame
    products: DataFrame
    customers: DataFrame
    reps: DataFrame
    product_dim: DataFrame
    time_dim: DataFrame
    sales_facts: DataFrame
    reps_facts: DataFrame
    ask: Questions


def _make_product_report(
    report_func: Callable[..., DataFrame],
) -> Callable[[Snapshot], DataFrame]:
    return lambda snapshot: report_func(snapshot.sales_facts, snapshot.product_dim)


REPORTS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "product_quarterly_revenue": lambda snapshot: standing.product_quarterly_revenue(
        snapshot.sales_facts,
        snapshot.product_dim,
        snapshot.ask.product,
        snapshot.ask.revenue_year,
    ),
    "product_units_in_country": lambda snapshot: standing.product_units_in_country(
        snapshot.sales_facts,
        snapshot.product_dim,
        snapshot.ask.product,
        snapshot.ask.country,
        snapshot.ask.units_year,
    ),
    "top_rep_of_year": lambda snapshot: standing.top_rep_of_year(
        snapshot.reps_facts, snapshot.ask.top_rep_year
    ),
    "top_products_by_revenue": _make_product_report(products.top_by_revenue),
    "product_revenue_units_by_quarter": _make_product_report(
        products.revenue_and_units_by_quarter
    ),
    "product_revenue_by_country": _make_product_report(products.revenue_by_country),
    "top_products_per_country": _make_product_report(products.top_per_country),
    "product_quarter_growth": _make_product_report(products.quarter_growth),
    "revenue_by_currency": _make_product_report(products.revenue_by_currency),
    "sales_cube": _make_product_report(products.sales_cube),
    "country_revenue_by_quarter": lambda snapshot: products.country_revenue_by_quarter(
        snapshot.sales_facts
    ),
    "rep_average_by_quarter": lambda snapshot: reps.average_by_quarter(
        snapshot.reps_facts
    ),
    "rep_commission_by_quarter": lambda snapshot: reps.commission_by_quarter(
        snapshot.reps_facts, snapshot.reps
    ),
    "rep_sales_trend": lambda snapshot: reps.monthly_trend(snapshot.reps_facts),
    "rep_activity_by_weekday": lambda snapshot: reps.activity_by_weekday(
        snapshot.reps_facts, snapshot.time_dim
    ),
    "rep_territory_ranking": lambda snapshot: reps.territory_ranking(
        snapshot.reps_facts, snapshot.reps, snapshot.ask.top_rep_year
    ),
    "rep_account_networks": lambda snapshot: reps.account_networks(
        snapshot.sales, snapshot.customers
    ),
    "customer_revenue_ranking": lambda snapshot: customers.revenue_ranking(
        snapshot.sales, snapshot.products, snapshot.customers
    ),
    "customer_cohort_retention": lambda snapshot: customers.cohort_retention(
        snapshot.sales
    ),
    "frequent_product_sets": lambda snapshot: customers.frequent_product_sets(
        snapshot.sales, snapshot.products
    ),
    "customer_country_conflicts": lambda snapshot: customer_checks.find_country_conflicts(
        snapshot.sales, snapshot.customers
    ),
    "customer_name_clusters": lambda snapshot: customer_checks.cluster_customer_names(
        snapshot.customers
    ),
    "repeated_txn_report": lambda snapshot: sales_checks.find_duplicate_txns(
        snapshot.sales
    ),
    "returns_with_purchase": lambda snapshot: sales_checks.returns_with_purchase(
        snapshot.sales
    ),
    "sales_before_hire": lambda snapshot: sales_checks.sales_before_hire(
        snapshot.sales, snapshot.reps
    ),
    "reconcile_facts": lambda snapshot: sales_checks.reconcile(
        snapshot.sales, snapshot.products, snapshot.sales_facts, snapshot.reps_facts
    ),
    "check_foreign_keys": lambda snapshot: rules.foreign_key_violations(
        snapshot.sales, snapshot.reps, snapshot.customers, snapshot.products
    ),
    "check_star_columns": lambda snapshot: rules.column_violations(
        snapshot.product_dim, snapshot.sales_facts, snapshot.reps_facts
    ),
    "profile_store_tables": lambda snapshot: profile.profile_columns(
        {
            "sales": snapshot.sales,
            "products": snapshot.products,
            "customers": snapshot.customers,
            "reps": snapshot.reps,
        }
    ),
}


def run_reports(
    spark: SparkSession,
    store_path: str,
    star_path: str,
    report_names: Sequence[str],
    params: Questions = Questions(),
) -> dict[str, DataFrame]:
    """Run the named :data:`REPORTS` against a single read-only snapshot of the warehouse."""
    store = Store(Location(spark, store_path))
    star = Star(Location(spark, star_path))
    tables = [store.sales, store.products, store.customers, store.reps]
    tables += [star.product_dim, star.time_dim, *star.facts]
    with store.reading(), star.reading():
        snapshot = Snapshot(
            **{table.location.name: table.read() for table in tables}, ask=params
        )
        return {name: REPORTS[name](snapshot) for name in report_names}
