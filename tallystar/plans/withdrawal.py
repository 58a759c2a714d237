"""Deletion of sales from mistakenly loaded files, in both the store and the star schema."""

import logging

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.dates import date_from_key
from tallystar.plans.star import Star, replace_dimensions
from tallystar.plans.star_refresh import rebuild_reps_facts, rebuild_sales_facts
from tallystar.plans.store import Store, get_sale_years
from tallystar.session import run_concurrently

logger = logging.getLogger(__name__)


def withdraw_files(store: Store, star: Star, file_filter: Column) -> list[int]:
    """Delete the sales whose ``file_name`` matches ``file_filter``. Returns the affected years.

    Only those year partitions are rewritten. The remaining sales keep their ids, as do all products
    and customers, even if their price or country came from a withdrawn file. The operation is
    idempotent. An interrupted withdrawal must be rerun before any other operation.
    """
    job_name = f"the withdrawal of {file_filter}"
    is_withdrawn = file_filter.eqNullSafe(True)
    with star.updating(job_name, follows=store), store.updating(job_name):
        sales = store.sales.prepare().read()
        years = get_sale_years(sales.where(is_withdrawn))
        if years:
            remaining_sales = sales.where(F.col("year").isin(years) & ~is_withdrawn)
            products = store.products.read()
            reps = store.reps.read()
            run_concurrently(
                store.spark,
                lambda: rebuild_sales_facts(remaining_sales, products, star, years),
                lambda: rebuild_reps_facts(
                    remaining_sales, products, reps, star, years
                ),
            )
            facts = star.sales_facts.read().withColumn(
                "sale_date", date_from_key(F.col("date_id"))
            )
            replace_dimensions(facts, products, star)
            # Rewrite the store last so a retry can still find the affected years in it.
            store.sales.rewrite(remaining_sales, partitions=years)
    logger.info("withdrew sales from the years %s of %s", years, store.location.path)
    return years
