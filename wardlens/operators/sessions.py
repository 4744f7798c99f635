"""Gap-based sessionization: group consecutive events at most ``gap`` apart into runs (sessions).

Events in a time bucket no wider than the gap always belong to the same run, so each bucket is first
reduced to a span (``start``, ``end``), which Spark partially aggregates before the shuffle. Only
spans are sorted per key, and their count is bounded by the time range regardless of event density.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import null_as_false
from wardlens.functions.times import time_bucket


def aggregate_slice_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, width: timedelta
) -> DataFrame:
    """Return the first and last timestamp per key and time bucket, ignoring null timestamps."""
    return (
        events.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, time_bucket(time_col, width).alias("_slice"))
        .agg(F.min(time_col).alias("start"), F.max(time_col).alias("end"))
        .drop("_slice")
    )


def assign_run_numbers(
    spans: DataFrame, keys: Sequence[str], gap: timedelta | Column
) -> DataFrame:
    """Add ``run_no``, the zero-based run index per key. Spans may overlap or be duplicated."""
    window = Window.partitionBy(*keys).orderBy("start")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "_opens",
            null_as_false(F.col("start") - max_prior_end > F.lit(gap)).cast("int"),
        )
        .withColumn("run_no", F.sum("_opens").over(window))
        .drop("_opens")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta | Column
) -> DataFrame:
    """Merge each key's spans that are at most ``gap`` apart."""
    return (
        assign_run_numbers(spans, keys, gap)
        .groupBy(*keys, "run_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run_no")
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return one row per run, with ``start`` and ``end``. A single-event run has zero duration."""
    return merge_spans(aggregate_slice_spans(events, keys, time_col, gap), keys, gap)
