"""Running aggregates over series that may be too long for one task.

A plain window sorts a whole series in one task. This module splits each series into ordered slices,
runs the window within each slice, and combines the result with the other slices' partial
aggregates (one row per slice).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, the current one."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # Reverse the sort to look ahead: unbounded following frames take quadratic time in Spark.
        direction = F.desc_nulls_first if self.looks_ahead else F.asc_nulls_last
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Return the running sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def rows_before() -> RunningAggregate:
    """Return the row's 0-based position in its series."""
    return sum_before(F.lit(1))


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum preceding value. Acts as a lag on a struct starting with the sort key."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum following value. Acts as a lead on a struct starting with the sort key."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_id: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to each series, partitioned by non-null ``keys``.

    Series are sorted by ``order_by``, ascending with nulls last. ``slice_id`` must be non-null and
    non-decreasing in that order. ``rows`` is read twice, so materialize it if it is expensive.
    """
    slice_keys = [*keys, "_slice"]
    sliced = rows.withColumn("_slice", slice_id)
    partial_aggs = sliced.groupBy(slice_keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_slice_aggs = partial_aggs.select(
        *slice_keys,
        *(
            measure.aggregate(name)
            .over(measure.window(keys, ["_slice"]))
            .alias(f"_far_{name}")
            for name, measure in measures.items()
        ),
    )
    agg_cols = (
        measure.combine(
            measure.aggregate(measure.value).over(measure.window(slice_keys, order_by)),
            F.col(f"_far_{name}"),
        ).alias(name)
        for name, measure in measures.items()
    )
    # The window already requires a shuffle by slice, so a sort-merge join adds no extra cost.
    return sliced.join(cross_slice_aggs.hint("merge"), slice_keys).select(
        *rows.columns, *agg_cols
    )
