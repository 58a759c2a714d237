"""Row numbers, running sums and lag/lead over groups of any size.

A plain window sends each group to a single task, even if it holds all sales or a whole year of
them. Here the rows are range-partitioned by sort key into ranges of about equal size, the window
runs within each range, and a per-range summary carries the result across range boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.operators.joins import join_null_safe
from tallystar.sources.scratch import checkpointed, materialized

_RANGE_COLUMN = "_range"
_TIE_BREAK_COLUMN = "_tie_break"
_CARRY_COLUMN = "_carried"

MIN_ROWS_PER_RANGE = 5_000
MAX_ROWS_PER_RANGE = 5_000_000
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 1_000_000
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class Ordered:
    """A builder for window columns over rows sorted by ``keys``, ascending with nulls first.

    ``Ordered.by(sales, "year", "sale_id").number("line_no", within=["year"]).rows``

    A row's range depends only on its key values, so a task retried after an executor loss gets the
    same rows. The order of rows with equal keys is unspecified.
    """

    keys: tuple[str, ...]
    _source: DataFrame
    _result: DataFrame

    @classmethod
    def by(cls, df: DataFrame, *keys: str, total: int | None = None) -> "Ordered":
        """Range-partition ``df`` by ``keys``. ``total`` is the row count, computed if omitted.

        The key columns are scanned several times, so checkpoint input that is expensive to compute.
        """
        total = df.count() if total is None else total
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_ranges = max(num_partitions, math.ceil(total / MAX_ROWS_PER_RANGE))
        num_ranges = max(
            2, min(math.ceil(total / MIN_ROWS_PER_RANGE), target_ranges, _MAX_RANGES)
        )
        boundaries = _sample_range_boundaries(df, keys, total, num_ranges)
        if len(set(boundaries)) < len(boundaries):
            # A skewed key fills more than one range. Add a tie-breaker so its rows can be split.
            df = checkpointed(
                df.withColumn(_TIE_BREAK_COLUMN, F.monotonically_increasing_id())
            )
            keys = (*keys, _TIE_BREAK_COLUMN)
            boundaries = _sample_range_boundaries(df, keys, total, num_ranges)
        ranged = _with_range_id(df, keys, boundaries)
        return cls(keys, ranged, ranged.repartitionById(num_ranges, _RANGE_COLUMN))

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with the columns added so far."""
        return self._result.drop(_RANGE_COLUMN, _TIE_BREAK_COLUMN)

    def where(self, condition: Column) -> "Ordered":
        """Filter the rows; ``condition`` may reference the columns added so far."""
        filtered = checkpointed(self._result.where(condition))
        return Ordered(self.keys, filtered, filtered.repartition(_RANGE_COLUMN))

    def number(self, name: str, within: Sequence[str] = ()) -> "Ordered":
        """Add consecutive row numbers, starting at 1 in each ``within`` group."""
        local_row_number = F.row_number().over(self._window(within)).cast("bigint")
        return self._accumulate(name, local_row_number, F.count("*"), within)

    def running_sum(
        self, name: str, value: str, within: Sequence[str] = ()
    ) -> "Ordered":
        """Add an inclusive running sum of ``value`` per group. ``value`` must not contain nulls."""
        window = self._window(within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._accumulate(name, F.sum(value).over(window), F.sum(value), within)

    def previous(self, name: str, value: str, within: Sequence[str]) -> "Ordered":
        """Add the ``value`` of the previous row in the group (lag); null for the first row."""
        return self._neighbour(name, value, within, 1)

    def following(self, name: str, value: str, within: Sequence[str]) -> "Ordered":
        """Add the ``value`` of the next row in the group (lead); null for the last row."""
        return self._neighbour(name, value, within, -1)

    def _window(self, within: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(_RANGE_COLUMN, *within).orderBy(*self.keys)

    def _accumulate(
        self, name: str, local_expr: Column, total: Column, within: Sequence[str]
    ) -> "Ordered":
        result = self._result.withColumn(name, local_expr)
        totals = self._source.groupBy(_RANGE_COLUMN, *within).agg(
            total.alias(_CARRY_COLUMN)
        )
        if within:
            preceding = _cross_range_window(within).rowsBetween(
                Window.unboundedPreceding, -1
            )
            result = self._carry(
                result, totals, F.sum(_CARRY_COLUMN).over(preceding), within
            )
            offset = F.coalesce(_CARRY_COLUMN, F.lit(0))
        else:
            offset = F.get(_partition_offsets(totals), _RANGE_COLUMN)
        return replace(
            self,
            _result=result.withColumn(name, F.col(name) + offset).drop(_CARRY_COLUMN),
        )

    def _neighbour(
        self, name: str, value: str, within: Sequence[str], offset: int
    ) -> "Ordered":
        # Wrap the value in a struct to distinguish a null value from a missing neighbour.
        wrapped = F.struct(F.col(value).alias("value"))
        result = self._result.withColumn(
            name, F.lag(wrapped, offset).over(self._window(within))
        )
        boundary_value = (F.max_by if offset > 0 else F.min_by)(
            wrapped, F.struct(*self.keys)
        )
        summary = self._source.groupBy(_RANGE_COLUMN, *within).agg(
            boundary_value.alias(_CARRY_COLUMN)
        )
        carry_expr = F.lag(_CARRY_COLUMN, offset).over(_cross_range_window(within))
        result = self._carry(result, summary, carry_expr, within)
        result = result.withColumn(name, F.coalesce(name, _CARRY_COLUMN)["value"])
        return replace(self, _result=result.drop(_CARRY_COLUMN))

    def _carry(
        self,
        df: DataFrame,
        summary: DataFrame,
        carry_expr: Column,
        within: Sequence[str],
    ) -> DataFrame:
        carryover = summary.withColumn(_CARRY_COLUMN, carry_expr).where(
            F.col(_CARRY_COLUMN).isNotNull()
        )
        if tuple(within) == self.keys[: len(within)]:
            # The group keys are a prefix of the sort keys, so at most one group spans each boundary.
            carryover = F.broadcast(carryover)
        else:
            # The size is unbounded, so materialize to give the planner accurate size statistics.
            carryover = materialized(carryover)
        return join_null_safe(df, carryover, [_RANGE_COLUMN, *within], "left")


def add_unordered_row_numbers(
    df: DataFrame, name: str, after: int = 0, is_checkpointed: bool = False
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, without shuffling or sorting the rows.

    Checkpointed input already has a stable row order, so it does not need a second checkpoint.
    """
    indexed = df.withColumn(name, F.monotonically_increasing_id())
    indexed = indexed if is_checkpointed else checkpointed(indexed)
    partition_id = F.shiftright(name, _ROW_NUMBER_BITS).cast("int")
    local_index = F.col(name).bitwiseAND(2**_ROW_NUMBER_BITS - 1)
    offsets = _partition_offsets(indexed.groupBy(partition_id).count())
    return indexed.withColumn(
        name, F.get(offsets, partition_id) + local_index + (after + 1)
    )


def _cross_range_window(within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within).orderBy(_RANGE_COLUMN)


def _partition_offsets(totals: DataFrame) -> Column:
    """Build an array of exclusive prefix sums from one (index, total) row per partition."""
    totals_by_index = dict(totals.collect())
    ordered_totals = (
        totals_by_index.get(index, 0)
        for index in range(max(totals_by_index, default=0))
    )
    offsets = ", ".join(
        f"'{offset}'" for offset in accumulate(ordered_totals, initial=0)
    )
    return F.expr(f"CAST(array({offsets}) AS array<{totals.dtypes[1][1]}>)")


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], total: int, num_ranges: int
) -> list[str]:
    """Return sampled key quantiles as JSON. They affect partition balance, never the result."""
    fraction = min(_SAMPLES_PER_RANGE * num_ranges, _MAX_SAMPLES, total) / max(total, 1)
    sample = df.select(*keys).sample(fraction, seed=0)
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(F.struct(*keys))).alias("keys")
    )
    boundaries = F.transform(
        F.sequence(F.lit(1), F.lit(num_ranges - 1)),
        lambda i: F.to_json(
            F.get("keys", (i / num_ranges * F.size("keys")).cast("int")), _JSON_OPTIONS
        ),
    )
    return sorted_sample.select(F.array_compact(boundaries)).collect()[0][0]


def _with_range_id(
    df: DataFrame, keys: Sequence[str], boundaries: list[str]
) -> DataFrame:
    """Add each row's range id, the number of boundaries at or below its key, by binary search."""
    schema = f"array<{df.select(*keys).schema.simpleString()}>"
    ranged = df.withColumn(_RANGE_COLUMN, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        # Each step bisects the current ranges, so it only needs their midpoint boundaries.
        pivots = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = F.get(
            F.from_json(F.lit(f"[{pivots}]"), schema, _JSON_OPTIONS), _RANGE_COLUMN
        )
        upper_half = F.when(F.struct(*keys) >= pivot, 1).otherwise(0)
        ranged = ranged.withColumn(_RANGE_COLUMN, F.col(_RANGE_COLUMN) * 2 + upper_half)
    return ranged
