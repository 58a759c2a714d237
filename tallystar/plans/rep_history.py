"""Point-in-time history of each rep's territory and commission."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.joins import join_as_of_day
from tallystar.operators.ordered import Ordered
from tallystar.plans.records import ARRIVAL_ORDER
from tallystar.sources.scratch import checkpointed


def build_rep_history(rep_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension from valid rep records, in arrival order.

    A version starts with a rep's first record and with each record whose territory or commission
    differs from the previous one. It is valid until the next version starts.
    """
    tracked_attrs = F.struct("territory", "commission").alias("terms")
    rep_updates = checkpointed(
        rep_records.select("rep_id", *ARRIVAL_ORDER, tracked_attrs)
    )
    partition_cols = ["rep_id"]
    versions = (
        Ordered.by(rep_updates, "rep_id", *ARRIVAL_ORDER)
        .previous("earlier_terms", "terms", partition_cols)
        .where(~F.col("terms").eqNullSafe(F.col("earlier_terms")))
        .number("version", partition_cols)
        .following("valid_to", "received_at", partition_cols)
        .rows.select("*", "terms.*", F.col("received_at").alias("valid_from"))
    )
    return schemas.conform(versions, schemas.REP_HISTORY)


def territory_units_as_of(
    txns: DataFrame, rep_records: DataFrame, reps: DataFrame
) -> DataFrame:
    """Aggregate sale counts and units by quarter and the rep's territory as of the sale date.

    The territory comes from the rep's latest valid record received by the end of that day, falling
    back to the one stored in ``reps``.
    """
    daily_sales = txns.groupBy("rep_id", F.col("sale_date").alias("day")).agg(
        F.count("*").alias("sale_count"), F.sum("qty").alias("total_units")
    )
    daily_territory = rep_records.groupBy(
        "rep_id", F.to_date("received_at").alias("day")
    ).agg(F.max_by("territory", F.struct(*ARRIVAL_ORDER)).alias("territory_then"))
    return (
        join_as_of_day(daily_sales, daily_territory, ["rep_id"], "day")
        .join(reps.select("rep_id", "territory"), "rep_id", "left")
        .groupBy(
            F.coalesce("territory_then", "territory").alias("territory"),
            F.year("day").alias("year"),
            F.quarter("day").alias("quarter"),
        )
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("total_units").alias("total_units"),
        )
    )
