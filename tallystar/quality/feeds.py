"""Data-quality reports on the transaction feed and its impact on warehouse figures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.names import normalized_name
from tallystar.functions.parsing import parse_us_date
from tallystar.operators.medians import exact_median
from tallystar.operators.ordered import Ordered
from tallystar.operators.picks import first_per_key
from tallystar.plans.records import SOURCE_ORDER
from tallystar.schemas import EXACT_AMOUNT
from tallystar.sources.scratch import checkpointed


def summarize_late_arrivals(
    raw_txns: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Summarize arrival delays and count records dated in an earlier year, per month received.

    Includes every record with a parseable sale date, even if its other fields are invalid.
    """
    received_date = F.to_date("received_at")
    sale_date = F.col("sold")
    delay, count = F.col("delay"), F.col("count")
    histogram = checkpointed(
        raw_txns.withColumn("sold", parse_us_date(F.col("sale_date")))
        .groupBy(
            F.trunc(received_date, "month").alias("received_month"),
            F.datediff(received_date, sale_date).alias("delay"),
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.year(sale_date) < F.year(received_date)).alias("earlier_year"),
        )
    ).where(delay.isNotNull())
    totals = histogram.groupBy("received_month").agg(
        F.sum(count).alias("record_count"),
        F.sum(F.when(delay > late_after_days, count).otherwise(0)).alias("late_count"),
        F.sum("earlier_year").alias("earlier_year_count"),
        F.max(delay).alias("max_delay"),
    )
    medians = exact_median(histogram, "received_month", "delay", "median_delay")
    report = totals.join(medians, "received_month")
    return report.select(*totals.columns[:-1], "median_delay", "max_delay")


def first_price_gap(txns: DataFrame) -> DataFrame:
    """Compare each product's booked revenue (at its first price) with its invoiced revenue."""
    per_price = txns.groupBy("product_name", "unitcost").agg(
        F.sum("qty").alias("units"), F.min(F.struct(*SOURCE_ORDER)).alias("first_seen")
    )
    first_price = F.min_by("unitcost", "first_seen")
    booked_revenue = (first_price * F.sum("units")).cast(EXACT_AMOUNT)
    invoiced_revenue = F.sum(F.col("unitcost") * F.col("units")).cast(EXACT_AMOUNT)
    return per_price.groupBy("product_name").agg(
        first_price.alias("first_price"),
        F.min("unitcost").alias("min_price"),
        F.max("unitcost").alias("max_price"),
        F.count("*").alias("price_count"),
        booked_revenue.alias("booked_revenue"),
        invoiced_revenue.alias("invoiced_revenue"),
        (invoiced_revenue - booked_revenue).cast(EXACT_AMOUNT).alias("revenue_gap"),
    )


def summarize_rejects(typed_records: DataFrame) -> DataFrame:
    """Summarize rejects by file, reason and field: count, share of the file, and first record.

    An error that affects much of a file points to the upstream system, not to individual records.
    """
    counts = typed_records.groupBy("file_name", "reason", "bad_field").agg(
        F.count("*").alias("record_count"), F.min("record_no").alias("first_record")
    )
    file_total = F.sum("record_count").over(Window.partitionBy("file_name"))
    shares = counts.withColumn("file_share", F.col("record_count") / file_total)
    return shares.where(F.col("reason").isNotNull())


def find_missing_id_ranges(typed_txns: DataFrame) -> DataFrame:
    """Find the gaps in the sequence of accepted transaction ids.

    For each gap, ``rejected_ids`` counts ids seen only in invalid records and ``unseen_ids`` counts
    ids never received. Only adjacent sorted ids are compared, so cost is independent of gap size.
    """
    is_rejected = F.min(F.isnotnull("reason").cast("bigint")).alias("is_rejected")
    ids = checkpointed(
        typed_txns.where(F.isnotnull("txn_id")).groupBy("txn_id").agg(is_rejected)
    )
    accepted_ids = (
        Ordered.by(ids, "txn_id")
        .running_sum("rejected", "is_rejected")
        .where(F.col("is_rejected") == 0)
        .previous("previous_id", "txn_id", within=[])
        .previous("previously_rejected", "rejected", within=[])
    )
    gap_size = F.col("txn_id").cast("decimal(20,0)") - F.col("previous_id") - 1
    rejected_count = F.col("rejected") - F.col("previously_rejected")
    return accepted_ids.rows.where(gap_size > 0).select(
        (F.col("previous_id") + 1).alias("first_missing"),
        (F.col("txn_id") - 1).alias("last_missing"),
        rejected_count.alias("rejected_ids"),
        (gap_size - rejected_count).cast("decimal(20,0)").alias("unseen_ids"),
    )


def find_near_duplicate_products(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Find new product names that differ from a stored one only in case, spaces or Unicode form.

    A load would add each as a separate product with its own price. If several stored products
    match, the one with the lowest id is reported.
    """
    join_key = normalized_name(F.col("product_name")).alias("spelling")
    incoming = txns.groupBy("product_name").agg(F.count("*").alias("record_count"))
    unmatched = incoming.join(products, "product_name", "left_anti").select(
        "*", join_key
    )
    stored = products.select(
        join_key,
        F.col("product_id").alias("stored_id"),
        F.col("product_name").alias("stored_name"),
    )
    deduped_stored = first_per_key(stored, "spelling", ["stored_id"])
    return unmatched.join(deduped_stored, "spelling").drop("spelling")
