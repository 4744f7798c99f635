"""Mechanical ventilation periods, derived from the timestamps of ventilator chart events.

Events are grouped into periods in two ways. *Sessions* are the actual continuous runs. *Episodes*
follow an established cohort convention in which a run's last event starts the next group: events at
hours 0, 2, 4, 30, 32 and 34 produce sessions 0-4 and 30-34 but episodes 0-2 and 4-32. Use
episodes to reproduce cohorts built that way, and sessions to measure ventilation duration.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.clinical import VENTILATION_GAP, is_ventilation
from wardlens.functions.times import hundredths_of_hours, time_bucket
from wardlens.operators.frames import repeat_rows, sort_if
from wardlens.operators.sessions import assign_run_numbers, sessionize
from wardlens.plans.records import STAY_IDS, get_chart_rows, filter_by_subject
from wardlens.sources import ClinicalTables, Source, open_tables

# Partition keys for gap detection. hadm_id is only used to split the output episodes.
SEQUENCE_KEYS = ["subject_id", "stay_id"]

# Sentinel slice number that sorts events with a null timestamp last.
NULL_TIME_SLICE = 2**63 - 1


def ventilation_events(
    spark: SparkSession, source: Source, subject_id: int | None = None
) -> DataFrame:
    """Return ventilation events: chart rows whose item label starts with 'vent'."""
    tables = open_tables(spark, source).needing(
        chartevents="subject_id hadm_id stay_id charttime itemid",
        d_items="itemid label",
    )
    events = get_chart_rows(tables, is_ventilation())
    return filter_by_subject(events, subject_id).select(*STAY_IDS, "charttime")


def ventilation_sessions(
    spark: SparkSession,
    source: Source,
    subject_id: int | None = None,
    gap: timedelta = VENTILATION_GAP,
    ordered: bool = True,
) -> DataFrame:
    """Sessionize ventilation events into continuous runs of events at most ``gap`` apart."""
    sessions = sessionize(
        ventilation_events(spark, source, subject_id), STAY_IDS, "charttime", gap
    )
    return sort_if(
        ordered, spans_to_periods(sessions), "subject_id", "ventilation_start"
    )


def ventilation_episodes(
    spark: SparkSession,
    source: Source,
    subject_id: int | None = None,
    gap: timedelta = VENTILATION_GAP,
    ordered: bool = True,
) -> DataFrame:
    """Return ventilation episodes, where the last event of each run starts the next episode.

    Each episode therefore ends one event early, and later episodes include the preceding gap. See
    ``ventilation_sessions`` for actual durations.
    """
    spans = aggregate_episode_spans(ventilation_events(spark, source, subject_id), gap)
    return sort_if(
        ordered,
        spans_to_periods(build_episodes(spans, gap)),
        "subject_id",
        "ventilation_start",
    )


def ventilation_gaps(
    spark: SparkSession,
    source: Source,
    subject_id: int | None = None,
    gap: timedelta = VENTILATION_GAP,
) -> DataFrame:
    """Return each ventilation event with the next timestamp, an end-of-run flag and a group number.

    ``boundary`` is 1 unless the next event occurs within ``gap``. ``grp`` is the cumulative sum of
    ``boundary`` up to and including the event's timestamp. Events with a null timestamp sort last,
    and each is a boundary.
    """
    event_time = F.col("charttime")
    event_counts = (
        ventilation_events(spark, source, subject_id)
        .groupBy(*STAY_IDS, event_time)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "slice_no", F.coalesce(time_bucket(event_time, gap), F.lit(NULL_TIME_SLICE))
        )
    )
    slice_window = Window.partitionBy(*SEQUENCE_KEYS, "slice_no").orderBy(
        event_time, "hadm_id"
    )
    slices = _aggregate_slices(event_counts, gap)
    grouped_events = event_counts.join(
        slices.hint("merge"), [*SEQUENCE_KEYS, "slice_no"]
    ).select(
        *STAY_IDS,
        event_time,
        "copies",
        F.coalesce(F.lead(event_time).over(slice_window), "next_start").alias(
            "after_copies"
        ),
        F.expr("grp_at_end - IF(charttime < end, boundaries, 0) AS grp"),
    )

    # Duplicates were collapsed for sorting. All but the last use their own timestamp as the next.
    next_time = F.when(F.col("copy_no") < F.col("copies"), event_time).otherwise(
        F.col("after_copies")
    )
    boundary = F.when(next_time - event_time <= F.lit(gap), 0).otherwise(1)
    return repeat_rows(grouped_events, "copies", "copy_no").select(
        *STAY_IDS,
        event_time,
        next_time.alias("next_charttime"),
        boundary.alias("boundary"),
        "grp",
    )


def ventilation_runs(
    tables: ClinicalTables, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return each ventilation run's ``start`` and ``end`` per key, including single-event runs."""
    return sessionize(get_chart_rows(tables, is_ventilation()), keys, "charttime", gap)


def spans_to_periods(spans: DataFrame) -> DataFrame:
    """Convert spans to periods with hours to two decimals, dropping any that round to zero."""
    return spans.select(
        *STAY_IDS,
        F.col("start").alias("ventilation_start"),
        F.col("end").alias("ventilation_end"),
        (hundredths_of_hours("start", "end") / 100).alias("ventilation_hours"),
    ).filter(F.col("ventilation_hours") > 0)


def aggregate_episode_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return the first, second-to-last and last distinct timestamps per stay and time slice."""
    slice_keys = [*STAY_IDS, "slice_no"]
    slice_window = Window.partitionBy(*slice_keys).orderBy("charttime")
    return (
        events.dropna(subset="charttime")
        .distinct()
        .withColumn("slice_no", time_bucket("charttime", gap))
        .withColumn("previous", F.lag("charttime").over(slice_window))
        .groupBy(slice_keys)
        .agg(
            F.min("charttime").alias("start"),
            F.max("previous").alias("before_end"),
            F.max("charttime").alias("end"),
        )
        .drop("slice_no")
    )


def build_episodes(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Build episodes from the output of ``aggregate_episode_spans``.

    The last timestamp of each run is assigned to the next episode.
    """
    run_end = F.max("end").over(Window.partitionBy(*SEQUENCE_KEYS, "run_no"))
    split_spans_expr = """stack(2,
        run_no, start, IF(end = run_end, before_end, end),
        run_no + 1, end, IF(end = run_end, end, NULL)
    ) AS (episode_no, start, end)"""
    return (
        assign_run_numbers(spans, SEQUENCE_KEYS, gap)
        .withColumn("run_end", run_end)
        .selectExpr(*STAY_IDS, split_spans_expr)
        .dropna(subset="end")
        .groupBy(*STAY_IDS, "episode_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("episode_no")
    )


def _aggregate_slices(event_counts: DataFrame, gap: timedelta) -> DataFrame:
    """Compute each slice's end, the next slice's start, and the boundary count and its running sum.

    A slice is no wider than ``gap``, so only the last of its timestamped events can be a boundary.
    """
    sequence_window = Window.partitionBy(*SEQUENCE_KEYS).orderBy("slice_no")
    within_gap = F.col("next_start") - F.col("end") <= F.lit(gap)
    boundary_count = (
        F.when(F.col("end").isNull(), F.col("events")).when(within_gap, 0).otherwise(1)
    )
    return (
        event_counts.groupBy(*SEQUENCE_KEYS, "slice_no")
        .agg(
            F.min("charttime").alias("start"),
            F.max("charttime").alias("end"),
            F.sum("copies").alias("events"),
        )
        .withColumn("next_start", F.lead("start").over(sequence_window))
        .withColumn("boundaries", boundary_count)
        .withColumn("grp_at_end", F.sum("boundaries").over(sequence_window))
    )
