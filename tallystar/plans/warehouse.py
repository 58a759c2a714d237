"""End-to-end pipeline: drop folder to store, store to star schema, star schema to reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.plans.deliveries import apply_delivery
from tallystar.plans.full_load import load_files
from tallystar.plans.star import Star, build_star
from tallystar.plans.star_refresh import refresh_star
from tallystar.plans.store import Store
from tallystar.reports.standing import Questions, build_answers
from tallystar.sources import drop_folder
from tallystar.sources.filesystem import Location

logger = logging.getLogger(__name__)


def run_warehouse(files: DataFrame, store_path: str, star_path: str) -> Star:
    """Bring the store and the star schema up to date with routed XML files.

    A stage is skipped if its output is complete and was built from the current input. An
    interrupted run therefore resumes at the unfinished stage and never builds on partial output.
    """
    spark = files.sparkSession
    store = Store(Location(spark, store_path))
    star = Star(Location(spark, star_path))
    input_fingerprint = _fingerprint(files)
    if store.is_built_from(input_fingerprint):
        logger.info("the store at %s is up to date", store_path)
    else:
        load_files(files, store, input_fingerprint)
    if star.is_built_from(store.version()):
        logger.info("the star at %s is up to date", star_path)
    else:
        build_star(spark, store_path, star_path)
    return star


def deliver(
    files: DataFrame, store: Store, star: Star, delivery_name: str
) -> list[int]:
    """Apply a delivery of routed XML files to the store and star schema. Returns the years rebuilt.

    Idempotent for a given delivery. An interrupted delivery must be rerun before any other.
    """
    with star.updating(f"delivery {delivery_name}", follows=store):
        return refresh_star(store, star, apply_delivery(files, store, delivery_name))


def get_standard_answers(star: Star, params: Questions) -> DataFrame:
    """Answer the three standard business questions. The star schema must be complete."""
    with star.reading():
        sales_facts = star.sales_facts.read()
        reps_facts = star.reps_facts.read()
        return build_answers(sales_facts, reps_facts, star.product_dim.read(), params)


def _fingerprint(files: DataFrame) -> str:
    """Hash the paths, kinds, sizes and contents of the files, ignoring modification times."""
    input_files = drop_folder.filter_by_kind(files, drop_folder.REPS, drop_folder.TXNS)
    content_hash = drop_folder.content_digest(files)
    digest = F.bit_xor(F.xxhash64("file_path", "kind", "size_bytes", content_hash))
    file_count, combined_digest = input_files.agg(F.count("*"), digest).collect()[0]
    return f"{file_count} files, digest {combined_digest}"
