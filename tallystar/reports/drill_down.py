"""Drill down from a report aggregate to the underlying sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import iso_date
from tallystar.operators.ordered import Ordered
from tallystar.plans.store import filter_by_year
from tallystar.sources.scratch import checkpointed


def find_sales(
    sales: DataFrame, year: int, country: str, product_pattern: str
) -> DataFrame:
    """Filter sales by year, country and a case-sensitive ``LIKE`` pattern on the product name.

    ``line_no`` is the row number, ordered by sale date and then sale id.
    """
    predicate = (F.col("country") == country) & F.col("product_name").like(
        product_pattern
    )
    matching_sales = checkpointed(filter_by_year(sales, year).where(predicate))
    return (
        Ordered.by(matching_sales, "sale_date", "sale_id")
        .number("line_no")
        .rows.select(
            "line_no",
            "sale_id",
            "txn_id",
            iso_date(F.col("sale_date")).alias("iso_date"),
            "rep_id",
            "customer_name",
            "product_name",
            "qty",
        )
    )
