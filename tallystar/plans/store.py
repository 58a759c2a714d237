"""The normalized store: reps, products, customers, and sales partitioned by year.

Each product, customer and rep is defined by its first record in source order (file name, then
position in the file). Sales store no price; they are valued at their product's first price.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.functions.dates import in_year
from tallystar.operators.ordered import Ordered
from tallystar.operators.picks import first_per_key
from tallystar.plans import records
from tallystar.plans.records import SOURCE_ORDER
from tallystar.sources.filesystem import Location
from tallystar.sources.scratch import checkpointed
from tallystar.sources.table_set import TableSet


class Store(TableSet):
    """The tables of the normalized store under one folder."""

    def __init__(self, location: Location):
        super().__init__(location)
        self.reps = self.table("reps", schemas.REPS)
        self.products = self.table("products", schemas.PRODUCTS)
        self.customers = self.table("customers", schemas.CUSTOMERS)
        self.sales = self.table("sales", schemas.SOURCED_SALES, "year")
        self.rejects = self.table("rejects", schemas.REJECTS)
        self.skipped_files = self.table("skipped_files", schemas.SKIPPED_FILES)


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null date, deriving ``year`` unless that partition column exists."""
    sales = sales.where(F.col("sale_date").isNotNull())
    return (
        sales
        if "year" in sales.columns
        else sales.withColumn("year", F.year("sale_date"))
    )


def dated_sales_with_source(sales: DataFrame) -> DataFrame:
    """Apply :func:`filter_dated_sales` and add a null ``file_name`` column if it is missing."""
    defaults = (
        {}
        if "file_name" in sales.columns
        else {"file_name": F.lit(None).cast("string")}
    )
    return filter_dated_sales(sales).withColumns(defaults)


def filter_by_year(sales: DataFrame, year: int) -> DataFrame:
    """Filter sales to one year, by the ``year`` partition column if present, else by date range."""
    if "year" in sales.columns:
        return sales.where(F.col("year") == year)
    return sales.where(in_year(F.col("sale_date"), year))


def get_sale_years(sales: DataFrame) -> list[int]:
    """Return the distinct years that have sales, in ascending order."""
    return sorted(
        row.year
        for row in filter_dated_sales(sales).select("year").distinct().collect()
    )


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the highest id, or 0 if there are no rows."""
    return df.agg(F.coalesce(F.max(id_column), F.lit(0))).collect()[0][0]


def first_seen(txns: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Return each product or customer with the attributes and position of its first transaction.

    ``schema`` is the target table's schema: an id, a name, and the attributes to select.
    """
    _, name_column, *attributes = schema
    return first_per_key(
        txns.select(name_column, *attributes, *SOURCE_ORDER), name_column, SOURCE_ORDER
    )


def assign_member_ids(
    members: DataFrame, schema: schemas.Schema, id_offset: int = 0
) -> DataFrame:
    """Assign ids to :func:`first_seen` rows in source order, starting at ``id_offset + 1``."""
    id_column = next(iter(schema))
    numbered = Ordered.by(checkpointed(members), *SOURCE_ORDER).number(id_column).rows
    return numbered.withColumn(id_column, F.col(id_column) + id_offset).select(*schema)


def build_products(txns: DataFrame) -> DataFrame:
    """Build one row per exact product name, with its first transaction's price and currency."""
    return assign_member_ids(first_seen(txns, schemas.PRODUCTS), schemas.PRODUCTS)


def build_customers(txns: DataFrame) -> DataFrame:
    """Build one row per exact customer name, with its first transaction's country."""
    return assign_member_ids(first_seen(txns, schemas.CUSTOMERS), schemas.CUSTOMERS)


def build_reps(typed_reps: DataFrame) -> DataFrame:
    """Deduplicate reps by id, keeping the first accepted record."""
    return _first_rep_records(typed_reps).select(*schemas.REPS)


def build_rep_rejects(
    typed_reps: DataFrame, stored_reps: DataFrame | None = None
) -> DataFrame:
    """Return rep records that are invalid or repeat the id of an earlier record or stored rep."""
    deduped = _first_rep_records(typed_reps)
    columns = [*SOURCE_ORDER, *schemas.REPS]
    if stored_reps is not None:
        deduped = deduped.join(stored_reps.select("rep_id"), "rep_id", "left_anti")
    duplicates = (
        records.filter_accepted(typed_reps)
        .select(columns)
        .exceptAll(deduped.select(columns))
    )
    duplicate_rejects = duplicates.select(
        *SOURCE_ORDER,
        F.lit(records.DUPLICATE_ID).alias("reason"),
        F.lit("rep_code").alias("bad_field"),
        F.to_json(F.struct(*schemas.REPS)).alias("record"),
    )
    return records.rejected(typed_reps).unionByName(duplicate_rejects)


def build_rejects(
    typed_txns: DataFrame, typed_reps: DataFrame, stored_reps: DataFrame | None = None
) -> DataFrame:
    """Return a delivery's rejected transaction and rep records, each with its reason."""
    return records.rejected(typed_txns).unionByName(
        build_rep_rejects(typed_reps, stored_reps)
    )


def build_sales(
    txns: DataFrame, order_by: Sequence[str] = SOURCE_ORDER, total: int | None = None
) -> DataFrame:
    """Build sales from dated transactions, numbering ``sale_id`` from 1 within each year.

    Pass their row count as ``total``, if known, to avoid an extra scan.
    """
    ordered = Ordered.by(dated_sales_with_source(txns), "year", *order_by, total=total)
    numbered = ordered.number("_number", within=["year"]).rows
    return numbered.withColumn("sale_id", F.col("_number")).select(
        *schemas.SOURCED_SALES
    )


def build_load_ordered_sales(txns: DataFrame) -> DataFrame:
    """Like :func:`build_sales`, but add a ``load_no`` that is sequential across all years."""
    ordered = Ordered.by(filter_dated_sales(txns), *SOURCE_ORDER)
    numbered = ordered.number("load_no").number("sale_id", within=["year"])
    return numbered.rows.select(*schemas.LOAD_ORDERED_SALES)


def build_traced_sales(txns: DataFrame) -> DataFrame:
    """Build sales keyed by source file and record position instead of a generated id."""
    return (
        filter_dated_sales(txns)
        .withColumnRenamed("file_name", "file_path")
        .select(*schemas.TRACED_SALES)
    )


def _first_rep_records(typed_reps: DataFrame) -> DataFrame:
    return first_per_key(records.filter_accepted(typed_reps), "rep_id", SOURCE_ORDER)
