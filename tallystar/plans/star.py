"""Star schema tables: full builds, per-year loads, and control totals."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.functions.money import round_to_cents
from tallystar.operators.ordered import add_unordered_row_numbers
from tallystar.operators.unions import stack_labelled
from tallystar.plans import dimensions, facts
from tallystar.plans.store import Store, get_max_id
from tallystar.session import run_concurrently
from tallystar.sources.filesystem import Location
from tallystar.sources.scratch import checkpointed
from tallystar.sources.table import Table
from tallystar.sources.table_set import TableSet

logger = logging.getLogger(__name__)

# Maps each validation rule's name to a condition that is true when a fact row violates it.
Rules = Mapping[str, Column]


class Star(TableSet):
    """The dimension and fact tables under one folder. Fact tables are partitioned by year."""

    def __init__(self, location: Location):
        super().__init__(location)
        self.product_dim = self.table("product_dim", schemas.PRODUCT_DIM)
        self.time_dim = self.table("time_dim", schemas.TIME_DIM)
        self.country_dim = self.table("country_dim", schemas.COUNTRY_DIM)
        self.sales_facts = self.table(
            "sales_facts", schemas.SALES_FACTS, "year", "product_id"
        )
        self.reps_facts = self.table("reps_facts", schemas.REPS_FACTS, "year")
        self.dimensions = (self.product_dim, self.time_dim, self.country_dim)
        self.facts = (self.sales_facts, self.reps_facts)


def build_star(
    spark: SparkSession,
    store_path: str,
    star_path: str,
    rules: Mapping[str, Rules] | None = None,
) -> Star:
    """Rebuild the star schema at ``star_path`` from the store at ``store_path``.

    If ``rules`` (keyed by fact table name) are given, validate as in :func:`write_valid_years`.
    """
    store = Store(Location(spark, store_path))
    star = Star(Location(spark, star_path))
    store_version = store.version()
    # Validation may skip years, so a build with rules must not be marked as in sync with the store.
    with star.rebuilding(None if rules else store_version), store.reading():
        write = partial(_write_valid_years, rules=rules) if rules else _write_tables
        write(store.sales.read(), store.products.read(), store.reps.read(), star)
    return star


def write_star(
    sales: DataFrame, products: DataFrame, reps: DataFrame, star: Star
) -> Star:
    """Rebuild the star schema from the given DataFrames, which need not come from a store."""
    with star.rebuilding():
        _write_tables(sales, products, reps, star)
    return star


def write_valid_years(
    sales: DataFrame,
    products: DataFrame,
    reps: DataFrame,
    star: Star,
    rules: Mapping[str, Rules],
) -> DataFrame:
    """Like :func:`write_star`, but skip each year of a fact table that violates its ``rules``.

    The dimensions, the other years and the other fact table are written in full. Returns the
    validation results of :func:`load_valid_years`, labelled by ``table_name``.
    """
    with star.rebuilding():
        return _write_valid_years(sales, products, reps, star, rules)


def write_sales_facts_and_dimensions(
    sales: DataFrame, products: DataFrame, star: Star
) -> None:
    """Overwrite the sales facts and all three dimensions.

    Dates and countries are derived from the facts, so the sales are scanned only once.
    """
    daily_facts = with_fact_ids(facts.sales_facts(sales, products), star.sales_facts)
    run_concurrently(
        star.spark,
        lambda: star.sales_facts.replace(daily_facts),
        lambda: replace_dimensions(daily_facts, products, star),
    )


def replace_dimensions(daily_facts: DataFrame, products: DataFrame, star: Star) -> None:
    """Overwrite all three dimensions, scanning the facts once for ``sale_date`` and ``country``."""
    date_country_pairs = checkpointed(
        daily_facts.select("sale_date", "country").distinct()
    )
    run_concurrently(
        star.spark,
        lambda: star.time_dim.replace(dimensions.time_dim(date_country_pairs)),
        lambda: star.country_dim.replace(dimensions.country_dim(date_country_pairs)),
        lambda: star.product_dim.replace(dimensions.product_dim(products)),
    )


def with_fact_ids(df: DataFrame, table: Table) -> DataFrame:
    """Add the surrogate key (the table's first column), numbered from 1."""
    return add_unordered_row_numbers(df, next(iter(table.schema)))


def replace_facts(df: DataFrame, table: Table) -> Table:
    """Overwrite an entire fact table, assigning ids from 1."""
    return table.replace(with_fact_ids(df, table))


def replace_fact_years(df: DataFrame, table: Table, years: Sequence[int]) -> DataFrame:
    """Overwrite the given year partitions, keeping ids unique. Returns the rows written."""
    return _replace_years(
        checkpointed(df.where(F.col("year").isin(list(years)))), table, years
    )


def load_valid_years(df: DataFrame, table: Table, rules: Rules) -> DataFrame:
    """Load the years with no rule violations and skip the rest.

    Returns one row per year with its ``status``, ``fact_rows``, ``bad_rows`` and ``broken_rules``.
    """
    return _load_valid_years(checkpointed(df), table, rules)


def union_fact_tables(star: Star) -> DataFrame:
    """Union both stored fact tables, labelled by ``table_name`` and enriched with product names."""
    product_names = star.product_dim.read().select("product_id", "product_name")
    renames = {
        "total_sales_amount": "total_amount",
        "average_sales_amount": "average_amount",
    }
    return stack_labelled(
        "table_name",
        {
            "sales_facts": star.sales_facts.read().join(
                product_names, "product_id", "left"
            ),
            "reps_facts": star.reps_facts.read().withColumnsRenamed(renames),
        },
    )


def compute_control_totals(star: Star) -> DataFrame:
    """Compute dimension row counts, and per-year row counts, amounts and units for the facts."""
    row_count = F.count("*").alias("row_count")

    def aggregate_by_year(
        table: Table, amount_column: str, *extra_aggs: Column
    ) -> DataFrame:
        total = round_to_cents(F.sum(amount_column)).alias("total_amount")
        return table.read().groupBy("year").agg(row_count, total, *extra_aggs)

    units = F.sum("total_units").alias("total_units")
    return stack_labelled(
        "table_name",
        {
            "sales_facts": aggregate_by_year(star.sales_facts, "total_amount", units),
            "reps_facts": aggregate_by_year(star.reps_facts, "total_sales_amount"),
            **{
                table.location.name: table.read().agg(row_count)
                for table in star.dimensions
            },
        },
    )


def _write_tables(
    sales: DataFrame, products: DataFrame, reps: DataFrame, star: Star
) -> None:
    """Write each table in a single job that commits all of its years or none."""
    run_concurrently(
        star.spark,
        lambda: write_sales_facts_and_dimensions(sales, products, star),
        lambda: replace_facts(facts.reps_facts(sales, products, reps), star.reps_facts),
    )


def _write_valid_years(
    sales: DataFrame,
    products: DataFrame,
    reps: DataFrame,
    star: Star,
    rules: Mapping[str, Rules],
) -> DataFrame:
    def truncate_and_load(df: DataFrame, table: Table) -> tuple[str, DataFrame]:
        table_name = table.location.name
        empty_table = table.replace(schemas.create_empty_df(star.spark, table.schema))
        return table_name, _load_valid_years(df, empty_table, rules.get(table_name, {}))

    sales_facts, reps_facts = run_concurrently(
        star.spark,
        lambda: checkpointed(facts.sales_facts(sales, products)),
        lambda: checkpointed(facts.reps_facts(sales, products, reps)),
    )
    *validation_results, _ = run_concurrently(
        star.spark,
        lambda: truncate_and_load(sales_facts, star.sales_facts),
        lambda: truncate_and_load(reps_facts, star.reps_facts),
        lambda: replace_dimensions(sales_facts, products, star),
    )
    return stack_labelled("table_name", dict(validation_results))


def _load_valid_years(
    checkpointed_df: DataFrame, table: Table, rules: Rules
) -> DataFrame:
    bad_row_count = F.count_if(reduce(or_, rules.values(), F.lit(False)))
    violated = F.array(
        *(F.when(F.bool_or(condition), name) for name, condition in rules.items())
    )
    validation_results = checkpointed(
        checkpointed_df.groupBy("year").agg(
            F.when(bad_row_count == 0, "loaded")
            .otherwise("rolled_back")
            .alias("status"),
            F.count("*").alias("fact_rows"),
            bad_row_count.alias("bad_rows"),
            F.array_join(violated, ", ").alias("broken_rules"),
        )
    )
    year_results = sorted(validation_results.collect())
    for year, _, _, bad_count, rule_names in year_results:
        if bad_count:
            logger.warning(
                "%s of %d held back: %d break %s",
                table.location.name,
                year,
                bad_count,
                rule_names,
            )
    _replace_years(
        checkpointed_df, table, [row.year for row in year_results if not row.bad_rows]
    )
    return validation_results


def _replace_years(
    checkpointed_df: DataFrame, table: Table, years: Sequence[int]
) -> DataFrame:
    id_column = next(iter(table.schema))
    df = checkpointed_df.where(F.col("year").isin(list(years)))
    max_id = get_max_id(table.prepare().read(but_for=years), id_column)
    numbered = add_unordered_row_numbers(df, id_column, max_id, is_checkpointed=True)
    table.replace_partitions(numbered, years)
    return numbered
