"""Input tables for the built-in queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallystar import schemas
from tallystar.sources.drop_folder import from_packed
from tallystar.sources.filesystem import Location

TABLES = {
    "xml_files": schemas.XML_FILES,
    "txn_records": schemas.TXN_RECORDS,
    "rep_records": schemas.REP_RECORDS,
    "stored_sales": schemas.STAGED_SALES,
    "stored_products": schemas.PRODUCTS,
    "stored_customers": schemas.CUSTOMERS,
    "stored_reps": schemas.REPS,
}

# By default, a file stream ignores files more than a week older than the newest one.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
_XML_BYTES_PER_PACKED_BYTE = 8


@dataclass(frozen=True)
class Dataset:
    """A read-only folder that contains each table in :data:`TABLES` as ``<name>.parquet``.

    A table may be a single file or a folder of files, and only needs to exist if it is used.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(TABLES[name]))
        return reader.parquet(self._location(name).path)

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(schemas.to_ddl(TABLES[name]))
        reader = reader.options(
            maxBytesPerTrigger=max_bytes_per_batch, **_NO_FILE_AGE_LIMIT_OPTIONS
        )
        # A file stream rejects a single-file path, but accepts a glob that matches only that file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(pattern)

    @cached_property
    def xml_files(self) -> DataFrame:
        """The drop folder contents as a table with one row per file, routed by file name."""
        return self._unpacked(self.read("xml_files"))

    @cached_property
    def arriving_xml_files(self) -> DataFrame:
        """:attr:`xml_files` as a stream."""
        return self._unpacked(self.stream("xml_files"))

    @cached_property
    def txn_records(self) -> DataFrame:
        """The feed of raw, unparsed transaction records."""
        return self.read("txn_records")

    @cached_property
    def rep_records(self) -> DataFrame:
        """The feed of raw, unparsed rep records."""
        return self.read("rep_records")

    @cached_property
    def sales(self) -> DataFrame:
        """The staged sales before partitioning by year; ``sale_date`` may be null."""
        return self.read("stored_sales")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("stored_products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("stored_customers")

    @cached_property
    def reps(self) -> DataFrame:
        return self.read("stored_reps")

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}.parquet")

    def _unpacked(self, files: DataFrame) -> DataFrame:
        packed_bytes = self._location("xml_files").size_bytes()
        return from_packed(files, packed_bytes * _XML_BYTES_PER_PACKED_BYTE)
