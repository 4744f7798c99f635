"""Exact quantiles of groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module builds
a histogram with narrow logarithmic bins, finds the bins that contain the target ranks, and sorts
only the distinct values in those bins.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import is_finite
from wardlens.operators.frames import materialize

BINS_PER_DOUBLING = 256

# No positive double has a base-2 logarithm below this.
_LEAST_EXPONENT = -1075


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group that has a finite value, with one column per named quantile.

    Quantile p lies at position p * (n - 1) of the sorted values, interpolated linearly. Keys may be
    null. ``weight`` names an optional column of frequency weights.
    """
    counts = materialize(
        df.filter(is_finite(value_col))
        .groupBy(*keys, F.col(value_col).cast("double").alias("_value"))
        .agg(F.sum(weight or F.lit(1)).alias("_count"))
        .select(
            F.struct(*keys).alias("_group"),
            _bin_index("_value").alias("_bin"),
            "_value",
            "_count",
        )
    )
    positions = {name: (F.col("_total") - 1) * p for name, p in quantiles.items()}
    bin_window = Window.partitionBy("_group", "_bin").orderBy("_value")
    first_rank = F.col("_below") + F.sum("_count").over(bin_window) - F.col("_count")
    return (
        counts.join(_find_quantile_bins(counts, positions.values()), ["_group", "_bin"])
        .withColumn("_rank", first_rank)
        .groupBy("_group", "_total")
        .agg(
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            )
        )
        .select("_group.*", *quantiles)
    )


def _bin_index(value_col: str) -> Column:
    """Map values to non-decreasing logarithmic bin indices. Zero has no logarithm and gets 0."""
    magnitude = F.ceil((F.log2(F.abs(value_col)) - _LEAST_EXPONENT) * BINS_PER_DOUBLING)
    return F.zeroifnull(F.signum(value_col) * magnitude).cast("int")


def _find_quantile_bins(counts: DataFrame, positions: Sequence[Column]) -> DataFrame:
    """Return the bins that bracket each position, with the count of values in lower bins."""
    group_window = Window.partitionBy("_group")
    offset, size = F.col("_below"), F.col("_size")
    return (
        counts.groupBy("_group", "_bin")
        .agg(F.sum("_count").alias("_size"))
        .withColumn("_below", F.sum(size).over(group_window.orderBy("_bin")) - size)
        .withColumn("_total", F.sum(size).over(group_window))
        .filter(
            reduce(
                or_, ((offset - 1 < pos) & (pos < offset + size) for pos in positions)
            )
        )
    )


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(F.col("_rank") <= F.floor(position), F.col("_value")))
    upper = F.max(F.when(F.col("_rank") <= F.ceil(position), F.col("_value")))
    fraction = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
