"""Parse and validate incoming records.

The same rules apply to XML files and record feeds. Typed records have three extra columns, all null
for an accepted record: ``reason``, ``bad_field`` (the first missing or unparseable field) and
``record`` (the raw fields as JSON, for reporting back to the sender).
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.functions import parsing
from tallystar.session import run_concurrently
from tallystar.sources.scratch import checkpointed, materialized
from tallystar.sources.xml_records import (
    ILL_FORMED_RECORD_NO,
    REP_LAYOUT,
    TXN_LAYOUT,
    scan_records,
)

ILL_FORMED = "ill_formed"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
DUPLICATE_ID = "duplicate_id"

SOURCE_ORDER = ("file_name", "record_no")
ARRIVAL_ORDER = ("received_at", *SOURCE_ORDER)

_VALIDATION_COLUMNS = ("reason", "bad_field", "record")

_TXN_PARSERS = {
    "txn_id": parsing.parse_bigint,
    "rep_id": parsing.parse_bigint,
    "sale_date": parsing.parse_us_date,
    "unitcost": parsing.parse_decimal,
    "qty": parsing.parse_int,
}
_TXN_REQUIRED = [name for name in TXN_LAYOUT.fields if name != "currency"]

_REP_PARSERS = {
    "rep_code": parsing.parse_rep_code,
    "hire_date": parsing.parse_month_name_date,
    "commission": parsing.parse_percent,
    "certified": F.isnotnull,
}
_REP_REQUIRED = [name for name in REP_LAYOUT.fields if name != "certified"]
_REP_LENIENT_FIELDS = ("hire_date", "commission")


def parse_txns(raw_df: DataFrame) -> DataFrame:
    """Parse raw transactions. All fields except currency must be present and parseable."""
    return _parse_and_validate(raw_df, schemas.RAW_TXN, _TXN_PARSERS, _TXN_REQUIRED)


def parse_reps(raw_df: DataFrame) -> DataFrame:
    """Parse raw rep records, converting ``rep_code`` to ``rep_id``.

    All fields are required except ``certified``, which is true when present. An unparseable hire
    date or commission becomes null without rejecting the record.
    """
    typed_df = _parse_and_validate(
        raw_df, schemas.RAW_REP, _REP_PARSERS, _REP_REQUIRED, _REP_LENIENT_FIELDS
    )
    return typed_df.withColumnRenamed("rep_code", "rep_id")


def parse_txn_files(files: DataFrame) -> DataFrame:
    """Parse a drop folder's transactions, emitting one rejected row per malformed file."""
    return _mark_ill_formed(parse_txns(scan_records(files, TXN_LAYOUT)))


def parse_rep_files(files: DataFrame) -> DataFrame:
    """Parse a drop folder's rep records, emitting one rejected row per malformed file."""
    return _mark_ill_formed(parse_reps(scan_records(files, REP_LAYOUT)))


def parse_files(files: DataFrame) -> list[DataFrame]:
    """Parse a folder's transactions and rep records once and materialize them for reuse.

    Downstream, even the records of the largest file are distributed across tasks.
    """
    return run_concurrently(
        files.sparkSession,
        lambda: materialized(parse_txn_files(files)),
        lambda: checkpointed(parse_rep_files(files)),
    )


def filter_accepted(typed_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return typed_df.where(F.col("reason").isNull()).drop(*_VALIDATION_COLUMNS)


def rejected(typed_df: DataFrame) -> DataFrame:
    """Return the source position and rejection reason of each invalid record."""
    return typed_df.where(F.col("reason").isNotNull()).select(*schemas.REJECTS)


def parse_valid_txns(raw_df: DataFrame) -> DataFrame:
    """Parse raw transactions and return only the valid ones."""
    return filter_accepted(parse_txns(raw_df))


def parse_valid_reps(raw_df: DataFrame) -> DataFrame:
    """Parse raw rep records and return only the valid ones."""
    return filter_accepted(parse_reps(raw_df))


def _parse_and_validate(
    raw_df: DataFrame,
    raw_schema: schemas.Schema,
    parsers: Mapping[str, Callable[[Column], Column]],
    required_fields: Sequence[str],
    lenient_fields: Sequence[str] = (),
) -> DataFrame:
    parsed_struct = F.struct(
        *(parse(F.col(name)).alias(name) for name, parse in parsers.items())
    )
    # The generator blocks predicate pushdown, so filtering on validation columns does not re-parse.
    parsed_df = raw_df.withColumn("_parsed", F.explode_outer(F.array(parsed_struct)))
    parsed_cols = {name: F.col(f"_parsed.{name}") for name in parsers}

    strict_cols = {
        name: value for name, value in parsed_cols.items() if name not in lenient_fields
    }
    has_missing_field = reduce(or_, (F.isnull(name) for name in required_fields))
    has_bad_value = reduce(or_, (value.isNull() for value in strict_cols.values()))
    bad_field = F.coalesce(
        *(
            F.when(F.isnull(strict_cols.get(name, name)), name)
            for name in required_fields
        )
    )
    validation_cols = {
        "reason": F.when(has_missing_field, MISSING_FIELD).when(
            has_bad_value, BAD_VALUE
        ),
        "bad_field": bad_field,
        "record": F.when(
            has_missing_field | has_bad_value, F.to_json(F.struct(*raw_schema))
        ),
    }
    return parsed_df.withColumns({**parsed_cols, **validation_cols}).drop("_parsed")


def _mark_ill_formed(typed_df: DataFrame) -> DataFrame:
    is_well_formed = F.col("record_no") != ILL_FORMED_RECORD_NO
    return typed_df.withColumns(
        {
            "reason": F.when(is_well_formed, F.col("reason")).otherwise(ILL_FORMED),
            "bad_field": F.when(is_well_formed, F.col("bad_field")),
            "record": F.when(is_well_formed, F.col("record")),
        }
    )
