"""Skew-resistant running aggregates over ordered groups.

A window partitioned by member sorts all of a member's rows in a single task, and one member can account for a third of
a table. ``OrderedGroups`` splits each large group into slices of consecutive rows, runs the window per slice, and
combines the result with the aggregate of the preceding slices. Smaller groups are not split, and all rows are shuffled
once, as they would be for a plain window. Only two small tables are broadcast, the slice boundaries and the subtotals,
and neither can have more rows than there are slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from loanshelf.operators.frames import get_min_slice_rows, get_shuffle_partitions
from loanshelf.operators.joins import skew_safe_join
from loanshelf.sources.scratch import checkpoint

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16

_SLICE = "_slice"
_IS_BOUNDARY = "_is_cut"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` that can be computed per slice. ``combine`` merges two nullable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_count() -> RunningAggregate:
    return running_sum(lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first), which must be unique within a group.

    Computing the slice boundaries reads the key and order columns, so ``rows`` should be a plain scan. ``self.rows``
    holds the input with two helper columns that identify each row's slice. Join and filter it as needed, then pass it
    to ``before`` or ``after``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        self._slice_keys = [*keys, _SLICE, _IS_BOUNDARY]
        self._cuts, max_boundaries = self._find_cuts(rows)

        sliced = self._with_cuts(rows).withColumn(_SLICE, lit(0))
        # The slice index is the number of boundaries at or before the row, found by binary search, one step per bit.
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate_slice = col(_SLICE) + 2**bit
            is_boundary_reached = try_element_at("_cuts", candidate_slice) <= struct(
                *order
            )
            sliced = sliced.withColumn(
                _SLICE,
                when(is_boundary_reached, candidate_slice).otherwise(col(_SLICE)),
            )
        self.rows = sliced.drop("_cuts")

    def _find_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, int]:
        """Return each large group's sorted slice boundaries and the maximum number of boundaries in any group.

        Returns ``(None, 0)`` if no group needs splitting. The choice of boundaries doesn't affect the result: sampling
        only balances the slice sizes. The sample limit caps the boundary count at twice the target number of slices.
        """
        spark, row_count = rows.sparkSession, rows.count()
        num_slices = min(
            row_count // get_min_slice_rows(spark),
            _SLICES_PER_PARTITION * get_shuffle_partitions(spark),
            _MAX_SLICES,
        )
        if num_slices <= 1:
            return None, 0

        sample_size = num_slices * _SAMPLES_PER_SLICE
        uniform_hash = xxhash64(*self._keys, *self._order) / 2.0**64 + 0.5
        sample = (
            rows.select(
                *self._keys,
                struct(*self._order).alias("position"),
                uniform_hash.alias("draw"),
            )
            .filter(col("draw") <= sample_size / row_count)
            .orderBy("draw")
            .limit(2 * sample_size)
        )
        positions = sort_array(collect_list("position"))
        boundary_positions = F.filter(
            positions, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
        )
        boundaries = checkpoint(
            sample.groupBy(*self._keys)
            .agg(boundary_positions.alias("_cuts"))
            .filter(size("_cuts") > 0)
        )
        max_boundaries = boundaries.agg(F.max(size("_cuts"))).first()[0]
        return (boundaries, max_boundaries) if max_boundaries else (None, 0)

    def _with_cuts(self, rows: DataFrame) -> DataFrame:
        if self._cuts is None:
            return rows.withColumns({"_cuts": array(), _IS_BOUNDARY: lit(False)})
        return skew_safe_join(rows, broadcast(self._cuts), *self._keys).withColumn(
            _IS_BOUNDARY, col("_cuts").isNotNull()
        )

    def latest(
        self, *columns: Column | str, where: Column | None = None
    ) -> RunningAggregate:
        """Build an aggregate for a struct of the order columns and ``columns`` of the latest row matching ``where``."""
        row = struct(*self._order, *columns)
        return running_max(row if where is None else when(where, row))

    def before(self, sliced: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate, computed over the preceding rows of the group."""
        return self._scan(sliced, aggregates, asc)

    def after(self, sliced: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate, computed over the following rows of the group."""
        return self._scan(sliced, aggregates, desc)

    def join(
        self, windowed: DataFrame, per_group: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the output of ``before`` or ``after``, without reshuffling it, to a table with one row per group."""
        slice_ids = sequence(lit(0), zeroifnull(array_size("_cuts")))
        per_slice = (
            self._with_cuts(per_group)
            .withColumn(_SLICE, explode(slice_ids))
            .drop("_cuts")
        )
        return windowed.join(
            per_slice, self._slice_keys if self._cuts is not None else self._keys, how
        )

    def _scan(
        self,
        sliced: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_preceding_window(
            partition_keys: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_keys).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        row_window = build_preceding_window(self._slice_keys, self._order)
        slice_window = build_preceding_window(self._keys, [_SLICE])
        within_slice, prior_slices, combined = {}, {}, {}
        for name, running_agg in aggregates.items():
            subtotal = running_agg.aggregate(running_agg.value)
            within_slice[name] = subtotal.over(row_window)
            prior_slices[f"_carried_{name}"] = running_agg.aggregate(subtotal).over(
                slice_window
            )
            combined[name] = running_agg.combine(col(f"_carried_{name}"), col(name))

        windowed = sliced.withColumns(within_slice)
        if self._cuts is None:
            windowed = windowed.withColumns(dict.fromkeys(prior_slices, lit(None)))
        else:
            grouped_by_slice = sliced.filter(_IS_BOUNDARY).groupBy(*self._slice_keys)
            per_slice = grouped_by_slice.agg(
                *(value.alias(name) for name, value in prior_slices.items())
            )
            windowed = skew_safe_join(windowed, broadcast(per_slice), *self._slice_keys)
        return windowed.withColumns(combined).drop(*prior_slices)
