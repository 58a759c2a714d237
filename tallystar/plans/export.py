"""Export the datasets for the sales analysis report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.unions import stack_labelled
from tallystar.plans.star import Star
from tallystar.reports import products, reps
from tallystar.schemas import MONEY, conform
from tallystar.session import run_concurrently
from tallystar.sources.filesystem import Location
from tallystar.sources.table import Table
from tallystar.sources.table_set import TableSet

_COMBINED_SCHEMA = {
    "report": "string",
    "product_name": "string",
    "country": "string",
    "rep_id": "bigint",
    "rep_name": "string",
    "year": "int",
    "quarter": "int",
    "amount": MONEY,
    "units": "bigint",
}
_COMBINED_COLUMN_RENAMES = {
    "total_revenue": "amount",
    "average_sales": "amount",
    "total_units": "units",
}


def export_report(spark: SparkSession, star_path: str, output_path: str) -> list[Table]:
    """Write the four datasets as tables under ``output_path``, overwriting any previous export.

    The export is marked complete only if the star schema did not change while they were computed.
    """
    star = Star(Location(spark, star_path))
    export = TableSet(Location(spark, output_path))
    with export.rebuilding(star.version()), star.reading():
        sales_facts = star.sales_facts.read()
        product_dim = star.product_dim.read()
        datasets = {
            "top_products": products.top_by_revenue(sales_facts, product_dim),
            "product_quarter": products.revenue_and_units_by_quarter(
                sales_facts, product_dim
            ),
            "product_country": products.revenue_by_country(sales_facts, product_dim),
            "rep_quarter": reps.average_by_quarter(star.reps_facts.read()),
        }
        writes = [
            partial(export.table(name, dict(df.dtypes)).replace, df)
            for name, df in datasets.items()
        ]
        return run_concurrently(spark, *writes)


def build_combined_report(tables: list[Table]) -> DataFrame:
    """Union the exported tables in long format, for tools that need a single sheet."""
    datasets = {
        table.location.name: table.read().withColumnsRenamed(_COMBINED_COLUMN_RENAMES)
        for table in tables
    }
    return conform(stack_labelled("report", datasets), _COMBINED_SCHEMA)
