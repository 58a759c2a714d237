"""A keyed merge-on-read table. Upserts are appended, so write cost scales with the rows changed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.sources.table import Table


@dataclass(frozen=True)
class VersionedTable:
    """A table whose current row for each key is the one in ``log`` with the highest ``version``.

    Key comparison is null-safe, and a key must always map to the same partition of the log.

    By default, reads sort each split to drop outdated rows before the shuffle. When keys have few
    versions, this partial aggregation costs more than it saves; set ``few_versions`` to shuffle
    the rows directly.
    """

    log: Table
    key: Sequence[str]
    version: str
    few_versions: bool = False

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the latest row for each key. ``key_filter`` is pushed down to the file scan."""
        df = (
            self.log.read() if key_filter is None else self.log.read().where(key_filter)
        )
        group_cols = list(dict.fromkeys([*self.key, self.log.partition_by]))
        df = df.repartition(*group_cols) if self.few_versions else df
        value_struct = F.struct(
            *(name for name in self.log.schema if name not in group_cols)
        )
        latest_df = df.groupBy(group_cols).agg(
            F.max_by(value_struct, self.version).alias("_row")
        )
        return latest_df.select(*group_cols, "_row.*").select(*self.log.schema)

    def upsert(
        self, updates_df: DataFrame, batch_id: str | None = None
    ) -> "VersionedTable":
        """Append new row versions without modifying existing files.

        The upsert is idempotent if ``batch_id`` is given.
        """
        self.log.append(updates_df, batch_id)
        return self

    def compact(self) -> list[int]:
        """Compact partitions where at least half the rows are outdated, and return their values.

        This threshold keeps the total rewrite cost proportional to the amount of data appended.
        """
        partition_col = F.col(self.log.partition_by)
        is_half_outdated = F.count("*") >= 2 * F.count_distinct(F.struct(*self.key))
        eligibility_df = (
            self.log.prepare().read().groupBy(partition_col).agg(is_half_outdated)
        )
        to_compact = sorted(
            value for value, is_eligible in eligibility_df.collect() if is_eligible
        )
        if to_compact:
            self.log.rewrite(
                self.read(partition_col.isin(to_compact)).hint(
                    "rebalance", partition_col
                )
            )
        return to_compact
