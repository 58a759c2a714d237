"""Typed Parquet tables whose writes can be retried after a failure.

A table is an ordinary folder of Parquet files, partitioned Hive-style, that any engine can read.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import join_null_safe
from tallystar.schemas import Schema, conform, to_ddl, create_empty_df, drop_columns
from tallystar.session import UNSORTED_WRITES, with_settings
from tallystar.sources.filesystem import Location, ManagedFolder

_READY = "_READY"
_APPLIED = "_APPLIED"
_EMPTIED = "_EMPTIED"
_EVERYTHING = "everything"
# Use a very large split size and an equal open cost, so files are neither split nor combined.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class IncompleteWriteError(RuntimeError):
    """A write was interrupted, and its output must not be read until the job is rerun."""


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema and an optional integer partition column.

    Rows are sorted by ``sort_by`` within each file, so filters on those columns can skip pages.
    """

    location: Location
    schema: Schema
    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def using(self, settings: Mapping[str, str]) -> "Table":
        """Return this table with Spark ``settings`` applied only to jobs derived from its reads."""
        location = Location(with_settings(self.spark, settings), self.location.path)
        return Table(location, self.schema, self.partition_by, self.sort_by)

    def read(self, but_for: Collection[int] = ()) -> DataFrame:
        """Read the table, excluding the partitions in ``but_for``. Supports partition pruning."""
        incomplete_partitions = self._being_replaced() - set(but_for)
        if (
            incomplete_partitions
            or self._unfinished_appends()
            or self._unfinished_rewrites()
        ):
            raise IncompleteWriteError(
                f"a write to {self.location.path} stopped midway; run it again"
            )
        df = self._scan(self.location)
        return df.where(~F.col(self.partition_by).isin(*but_for)) if but_for else df

    def unfinished_partitions(self) -> list[int]:
        """Return the partitions for which :meth:`replace_partitions` must be retried."""
        return sorted(self._being_replaced() - {_EVERYTHING})

    def partitions(self) -> list[int]:
        """Return the partition values that have a folder."""
        return sorted(
            int(folder.name.partition("=")[2]) for folder in self.location.children()
        )

    def partition(self, value: int) -> Location:
        """Return the folder for the given partition value."""
        return self._folder(self.location, value)

    def partition_counts(self) -> dict[int, int]:
        """Return the row count of each partition."""
        return dict(sorted(self.read().groupBy(self.partition_by).count().collect()))

    def prepare(self) -> "Table":
        """Create the table if it is missing, and commit any fully staged appends or rewrites."""
        self.location.make_folder()
        for staging in self._unfinished_appends():
            self._move_in(staging)
        for staging in self._unfinished_rewrites():
            self._write(
                self._scan_file_by_file(staging),
                self.location,
                "dynamic",
                in_order=True,
            )
            self._empty(json.loads((staging / _EMPTIED).read_text()))
            (staging / _APPLIED).write_text()
        return self

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the table with ``df``, discarding all existing rows, partitions and batch IDs.

        If this fails, reads raise until the table is successfully replaced.
        """
        self._mark_as_being_replaced({_EVERYTHING})
        for staging in self._unfinished_rewrites():
            (staging / _APPLIED).write_text()
        self._write(df, self.location, "static")
        self._mark_as_being_replaced(set())
        return self

    def replace_partitions(self, df: DataFrame, partitions: Collection[int]) -> "Table":
        """Overwrite only the given partitions with ``df``, whose rows must all belong to them.

        Use this when ``df`` can be recomputed from another source; otherwise see :meth:`rewrite`.
        If this fails, reads of these partitions raise until they are successfully replaced. ``df``
        is evaluated twice.
        """
        other_incomplete_partitions = self.prepare()._being_replaced() - set(partitions)
        self._mark_as_being_replaced(other_incomplete_partitions | set(partitions))
        existing_partitions = set(self.partitions()) & set(partitions)
        self._write(df, self.location, "dynamic")
        if existing_partitions:
            self._empty(existing_partitions - set(self._partitions_of(df)))
        self._mark_as_being_replaced(other_incomplete_partitions)
        return self

    def has_batch(self, batch_id: str) -> bool:
        """Return whether :meth:`append` has committed a batch with this ID."""
        return (self.location / "_appended" / _batch_folder_name(batch_id)).exists()

    def append(self, df: DataFrame, batch_id: str | None = None) -> "Table":
        """Append ``df`` atomically. The append is idempotent if ``batch_id`` is given.

        Files are written to a staging folder and moved into the table once all are complete. A
        retry moves any remaining files.
        """
        batch_id = uuid.uuid4().hex if batch_id is None else batch_id
        if not self.prepare().has_batch(batch_id):
            staging = self.location / "_appending" / _batch_folder_name(batch_id)
            self._write(df, staging / "rows", "static")
            (staging / _READY).write_text()
            self._move_in(staging)
        return self

    def insert_missing(self, df: DataFrame, key_cols: Sequence[str]) -> "Table":
        """Insert rows whose key is not yet in the table, leaving existing rows unchanged."""
        return self.append(df.join(self.prepare().read(), list(key_cols), "left_anti"))

    def rewrite(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        partitions: Collection[int] = (),
    ) -> "Table":
        """Overwrite ``partitions`` and any others present in ``df``, which derives from this table.

        The rows are staged and passed to ``validate``, which may raise, before the table is
        modified. The staged copy is kept until the write completes, so a failure loses no data.
        """
        folder = ManagedFolder(self._rewrites, "rewrite")
        staging = folder.location
        try:
            self._write(df, staging, "static")
            if validate:
                validate(self._scan(staging))
        except Exception:
            folder.remove()
            raise
        to_truncate = [
            value for value in partitions if not self._folder(staging, value).exists()
        ]
        (staging / _EMPTIED).write_text(json.dumps(to_truncate))
        (staging / _READY).write_text()
        self.prepare()
        folder.remove()
        return self

    def upsert(self, updates_df: DataFrame, key_cols: Sequence[str]) -> "Table":
        """Upsert ``updates_df``, matching rows on ``key_cols`` with null-safe equality.

        Only affected partitions are rewritten, so a key must always map to the same partition.
        ``updates_df`` is evaluated several times; checkpoint it if it is expensive to compute.
        """
        self.prepare()
        updates_df = conform(updates_df, self.schema)
        if not self.location.children():
            return self.append(updates_df)
        target_df = self.read()
        if self.partition_by:
            target_df = target_df.where(
                F.col(self.partition_by).isin(self._partitions_of(updates_df))
            )
        unchanged_df = join_null_safe(
            target_df, updates_df.select(*key_cols), key_cols, "left_anti"
        )
        return self.rewrite(unchanged_df.unionByName(updates_df))

    @property
    def _rewrites(self) -> Location:
        # Use a sibling folder, because overwriting an unpartitioned table clears its whole folder.
        return self.location.with_suffix(".rewrites")

    @property
    def _replacing(self) -> Location:
        parent, slash, name = self.location.path.rstrip("/").rpartition("/")
        return Location(self.spark, f"{parent}{slash}_{name}.replacing")

    def _mark_as_being_replaced(self, partitions: set[int | str]) -> None:
        self._replacing.write_text(json.dumps(list(partitions)))

    def _being_replaced(self) -> set[int | str]:
        marker = self._replacing
        try:
            return set(json.loads(marker.read_text())) if marker.exists() else set()
        except json.JSONDecodeError:
            return {_EVERYTHING}

    def _unfinished_appends(self) -> list[Location]:
        batches = (self.location / "_appending").children()
        return [staging for staging in batches if (staging / _READY).exists()]

    def _unfinished_rewrites(self) -> list[Location]:
        ready = [
            staging
            for staging in self._rewrites.children()
            if (staging / _READY).exists()
        ]
        return [staging for staging in ready if not (staging / _APPLIED).exists()]

    def _move_in(self, staging: Location) -> None:
        (staging / "rows").merge_into(self.location)
        committed_folder = self.location / "_appended"
        committed_folder.make_folder()
        staging.move_to(committed_folder / staging.name)
        self.spark.catalog.refreshByPath(self.location.path)

    def _scan(self, location: Location) -> DataFrame:
        reader = location.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(location.path).select(*self.schema)

    def _scan_file_by_file(self, location: Location) -> DataFrame:
        """Scan with one task per file, so writing the result preserves row order and file count."""
        session = with_settings(self.spark, {**_ONE_TASK_PER_FILE, **UNSORTED_WRITES})
        return self._scan(Location(session, location.path))

    def _folder(self, location: Location, partition: int) -> Location:
        return location / f"{self.partition_by}={partition}"

    def _partitions_of(self, df: DataFrame) -> list[int]:
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def _empty(self, partitions: Collection[int]) -> None:
        """Truncate each partition by overwriting it with an empty file.

        Spark's dynamic partition overwrite skips partitions that receive no rows.
        """
        for partition in partitions:
            empty_df = create_empty_df(
                self.spark, drop_columns(self.schema, self.partition_by)
            )
            empty_df.write.parquet(self.partition(partition).path, mode="overwrite")

    def _write(
        self,
        df: DataFrame,
        location: Location,
        overwrite_mode: str,
        *,
        in_order: bool = False,
    ) -> None:
        df = conform(df, self.schema)
        if self.sort_by and not in_order:
            df = df.sortWithinPartitions(
                *filter(None, [self.partition_by]), *self.sort_by
            )
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(location.path, mode="overwrite", partitionBy=self.partition_by)


def _batch_folder_name(batch_id: str) -> str:
    return "batch-" + quote(batch_id, safe="")
