"""Incrementally load a delivery into an existing store. Each step is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.picks import last_per_key
from tallystar.plans import records
from tallystar.plans import store as normalized
from tallystar.plans.full_load import log_skipped_files
from tallystar.plans.store import Store
from tallystar.session import run_concurrently
from tallystar.sources.drop_folder import get_skipped_files
from tallystar.sources.scratch import checkpointed
from tallystar.sources.table import Table


def apply_delivery(files: DataFrame, store: Store, delivery_name: str) -> list[int]:
    """Load a delivery's routed XML files and return the years of their sales.

    As in a full load, the first record wins: only new reps, products and customers are inserted.
    """
    typed_txns, typed_reps = records.parse_files(files)
    txns = records.filter_accepted(typed_txns)

    def write_rejects_then_reps() -> None:
        # Write rejects first, or a retry would reject this delivery's new reps as duplicates.
        rejects = normalized.build_rejects(
            typed_txns, typed_reps, store.reps.prepare().read()
        )
        store.rejects.append(rejects, delivery_name)
        store.reps.insert_missing(normalized.build_reps(typed_reps), ["rep_id"])

    with store.updating(f"delivery {delivery_name}"):
        run_concurrently(
            store.spark,
            lambda: append_sales(txns, store.sales, delivery_name),
            lambda: insert_new_members(txns, store.products),
            lambda: insert_new_members(txns, store.customers),
            write_rejects_then_reps,
            lambda: store.skipped_files.append(get_skipped_files(files), delivery_name),
            lambda: log_skipped_files(get_skipped_files(files)),
        )
    return normalized.get_sale_years(txns)


def insert_new_members(txns: DataFrame, table: Table) -> DataFrame:
    """Insert products or customers whose names are not in the table; existing rows never change.

    New ids continue after the current maximum. Returns the table with an ``is_new`` column.
    """
    id_col, name_col, *_ = table.schema
    existing_df = table.prepare().read()
    max_id = normalized.get_max_id(existing_df, id_col)
    new_members = normalized.first_seen(txns, table.schema).join(
        existing_df, name_col, "left_anti"
    )
    table.append(normalized.assign_member_ids(new_members, table.schema, max_id))
    return table.read().withColumn("is_new", F.col(id_col) > max_id)


def append_sales(txns: DataFrame, sales: Table, delivery_name: str) -> DataFrame:
    """Idempotently append valid transactions, continuing or starting each year's id sequence.

    Returns the rows added by this call, read back from the table. ``txns`` is read several times.
    """
    if sales.prepare().has_batch(delivery_name):
        return sales.read().limit(0)
    year = F.col("year")
    year_filter = year.isin(normalized.get_sale_years(txns))
    max_ids = (
        sales.read().where(year_filter).groupBy(year).agg(F.max("sale_id")).collect()
    )
    id_offset = F.coalesce(
        *(F.when(year == value, max_id) for value, max_id in max_ids), F.lit(0)
    )
    new_sales = normalized.build_sales(txns).withColumn(
        "sale_id", F.col("sale_id") + id_offset
    )
    return (
        sales.append(new_sales, delivery_name)
        .read()
        .where(year_filter & (F.col("sale_id") > id_offset))
    )


def upsert_reps(rep_records: DataFrame, reps: Table) -> DataFrame:
    """Upsert the latest valid record for each rep.

    Returns the table with an ``action`` column: 'inserted', 'replaced' or 'kept'.
    """
    latest_df = last_per_key(
        records.parse_valid_reps(rep_records), "rep_id", records.ARRIVAL_ORDER
    )
    existing_ids = (
        reps.prepare().read().select("rep_id", F.lit("replaced").alias("action"))
    )
    changes = latest_df.select(*schemas.REPS).join(existing_ids, "rep_id", "left")
    changes = checkpointed(changes.fillna({"action": "inserted"}))
    reps.upsert(changes, ["rep_id"])
    actions = changes.select("rep_id", "action")
    return reps.read().join(actions, "rep_id", "left").fillna({"action": "kept"})
