"""Read XML files as DataFrames of untyped records, parsing each file in the task that reads it."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.schemas import POSITION, Schema, to_ddl
from tallystar.sources import drop_folder, raw_files, xml_document

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xml_document)

ILL_FORMED_RECORD_NO = 0

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class RecordLayout:
    """The declared schema of an XML record: its file kind, its tag and each column's path."""

    kind: str
    tag: str
    fields: Mapping[str, str]


# The element and attribute names that senders use.
TXN_LAYOUT = RecordLayout(
    drop_folder.TXNS,
    "txn",
    {
        "txn_id": "@txnID",
        "rep_id": "@repID",
        "customer_name": "customer",
        "country": "country",
        "sale_date": "sale/date",
        "product_name": "sale/product",
        "unitcost": "sale/unitcost",
        "currency": "sale/unitcost/@currency",
        "qty": "sale/qty",
    },
)
REP_LAYOUT = RecordLayout(
    drop_folder.REPS,
    "rep",
    {
        "rep_code": "@rID",
        "surname": "demo[1]/sur",
        "first_name": "demo[1]/first",
        "phone": "demo[1]/phone",
        "hire_date": "demo[1]/hiredate",
        "commission": "commission",
        "territory": "territory",
        "certified": "certified",
    },
)
_TAG_BY_KIND = {layout.kind: layout.tag for layout in (TXN_LAYOUT, REP_LAYOUT)}


def scan_records(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse the layout's files into one row per record: ``file_name``, ``record_no`` and fields.

    A field is the decoded, untrimmed text of its path's first match: null if absent, '' if empty.
    A malformed file yields no records, only a sentinel row with :data:`ILL_FORMED_RECORD_NO`.
    """
    tag = layout.tag
    extractor = xml_document.FieldExtractor(layout.fields.values())
    null_values = [None] * len(layout.fields)

    def parse_records(
        document: xml_document.Document, file_name: str
    ) -> Iterator[tuple]:
        records = xml_document.iter_records(document, tag)
        if records is None:
            yield file_name, ILL_FORMED_RECORD_NO, *null_values
            return
        for record_no, record in enumerate(records, start=1):
            yield file_name, record_no, *extractor.of(record)

    schema = {**POSITION, **dict.fromkeys(layout.fields, "string")}
    return _flat_map_files(
        drop_folder.filter_by_kind(files, layout.kind),
        ["file_path"],
        parse_records,
        schema,
    )


def scan_well_formed_records(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Like :func:`scan_records`, but skip malformed files and rename ``file_name`` to ``file_path``."""
    records_df = scan_records(files, layout).where(
        F.col("record_no") != ILL_FORMED_RECORD_NO
    )
    return records_df.withColumnRenamed("file_name", "file_path")


def count_records(files: DataFrame) -> DataFrame:
    """Return each file's path, kind, size, ``well_formed`` flag and record count per kind.

    The count columns are named after the kinds, and are 0 for a malformed file.
    """

    def count_file_records(
        document: xml_document.Document, *metadata
    ) -> Iterator[tuple]:
        counts = xml_document.count_tags(document) or Counter()
        yield *metadata, bool(counts), *(counts[tag] for tag in _TAG_BY_KIND.values())

    metadata_schema = {"file_path": "string", "kind": "string", "size_bytes": "bigint"}
    schema = {
        **metadata_schema,
        "well_formed": "boolean",
        **dict.fromkeys(_TAG_BY_KIND, "bigint"),
    }
    return _flat_map_files(files, list(metadata_schema), count_file_records, schema)


def scan_paths(files: DataFrame) -> DataFrame:
    """Count the occurrences of each XML path within the records of each well-formed file."""

    def count_paths(document: xml_document.Document, kind: str) -> Iterator[tuple]:
        tag = _TAG_BY_KIND[kind]
        records = xml_document.iter_records(document, tag) or ()
        structure_counts = Counter(
            tuple(xml_document.iter_paths(record)) for record in records
        )
        occurrences = Counter()
        records_with = Counter()
        records_repeating = Counter()
        for structure, record_count in structure_counts.items():
            for path, path_count in Counter(structure).items():
                occurrences[path] += path_count * record_count
                records_with[path] += record_count
                records_repeating[path] += record_count if path_count > 1 else 0
        for path, total in occurrences.items():
            yield tag, path, total, records_with[path], records_repeating[path]

    counts_schema = dict.fromkeys(
        ["occurrences", "records_with", "records_repeating"], "bigint"
    )
    schema = {"record_tag": "string", "path": "string", **counts_schema}
    return _flat_map_files(
        drop_folder.filter_by_kind(files, *_TAG_BY_KIND), ["kind"], count_paths, schema
    )


def _flat_map_files(
    files: DataFrame,
    columns: list[str],
    parse_file: Callable[..., Iterator[tuple]],
    schema: Schema,
) -> DataFrame:
    """Call ``parse_file(document, *columns)`` on each file and return the rows it yields."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_schema = to_arrow_schema(spark_schema)
    is_packed = drop_folder.is_packed(files)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        client = raw_files.FolderClient()
        for batch in batches:
            for file_row in zip(*batch.columns):
                source, *values = (value.as_py() for value in file_row)
                yield from parse_file(
                    source if is_packed else client.file(*source), *values
                )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_rows(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    source = F.col("xml_text") if is_packed else F.array("folder", "file_path")
    return files.select(source.alias("source"), *columns).mapInArrow(
        read_batches, spark_schema
    )
