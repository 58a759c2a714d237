"""Incremental refresh of the star schema, rebuilding only the years affected by a delivery.

Each year is rebuilt from the store rather than updated in place, so a refresh is idempotent.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.plans import dimensions, facts
from tallystar.plans.star import Star, replace_fact_years
from tallystar.plans.store import Store
from tallystar.session import run_concurrently

logger = logging.getLogger(__name__)


def refresh_star(store: Store, star: Star, delivery_years: Sequence[int]) -> list[int]:
    """Refresh all tables after sales are added to ``delivery_years``. Returns the years rebuilt."""
    sales = store.sales.read()
    products = store.products.read()
    reps = store.reps.read()
    changed_years = find_changed_years(sales, products, star, delivery_years)
    rep_years = _add_new_rep_years(changed_years, reps, star)
    rebuild_reps_facts(sales, products, reps, star, rep_years)
    refresh_sales_facts_and_dimensions(sales, products, star, changed_years)
    logger.info("rebuilt years %s of %s", rep_years, star.location.path)
    return rep_years


def rebuild_reps_facts(
    sales: DataFrame,
    products: DataFrame,
    reps: DataFrame,
    star: Star,
    years: Sequence[int],
) -> None:
    """Rebuild the given year partitions of the rep facts."""
    daily_facts = facts.reps_facts(
        sales.where(F.col("year").isin(list(years))), products, reps
    )
    replace_fact_years(daily_facts, star.reps_facts, years)


def rebuild_sales_facts(
    sales: DataFrame, products: DataFrame, star: Star, years: Sequence[int]
) -> DataFrame:
    """Rebuild the given year partitions of the sales facts. Returns the rows written."""
    daily_facts = facts.sales_facts(
        sales.where(F.col("year").isin(list(years))), products
    )
    return replace_fact_years(daily_facts, star.sales_facts, years)


def find_changed_years(
    sales: DataFrame, products: DataFrame, star: Star, delivery_years: Sequence[int]
) -> list[int]:
    """Return the delivery years plus any years with previously unpriced sales of a new product."""
    new_products = products.join(
        star.product_dim.prepare().read(), "product_id", "left_anti"
    )
    other_year_sales = sales.where(~F.col("year").isin(list(delivery_years)))
    year_products = other_year_sales.select("year", "product_name").distinct()
    repriced = (
        year_products.join(new_products, "product_name", "left_semi")
        .select("year")
        .distinct()
    )
    return sorted([*delivery_years, *(row.year for row in repriced.collect())])


def refresh_sales_facts_and_dimensions(
    sales: DataFrame, products: DataFrame, star: Star, years: Sequence[int]
) -> None:
    """Rebuild the given year partitions of the sales facts and insert new dimension members."""
    facts_df = rebuild_sales_facts(sales, products, star, years)
    run_concurrently(
        star.spark,
        lambda: star.time_dim.insert_missing(
            dimensions.time_dim(facts_df), ["date_id"]
        ),
        lambda: star.country_dim.insert_missing(
            dimensions.country_dim(facts_df), ["country_name"]
        ),
    )
    # Insert products last so ``find_changed_years`` still detects them after an interrupted run.
    star.product_dim.insert_missing(dimensions.product_dim(products), ["product_id"])


def _add_new_rep_years(years: Sequence[int], reps: DataFrame, star: Star) -> list[int]:
    """Add years whose null rep names can be backfilled, and years whose write was interrupted."""
    pending = {*years, *star.reps_facts.prepare().unfinished_partitions()}
    unresolved = star.reps_facts.read(but_for=pending).where(F.isnull("rep_name"))
    resolved = facts.with_rep_name(
        unresolved.select("year", "rep_id").distinct(), reps
    ).dropna()
    return sorted(
        pending.union(row.year for row in resolved.select("year").distinct().collect())
    )
