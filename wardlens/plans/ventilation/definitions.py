"""Sensitivity of ventilation metrics to the sessionization method and gap threshold."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import VENTILATION_GAP
from wardlens.functions.times import HOUR, hundredths_of_hours
from wardlens.operators.frames import materialize, union_all
from wardlens.operators.quantiles import exact_quantiles
from wardlens.operators.sessions import merge_spans
from wardlens.plans.extracts.ventilation import (
    build_episodes,
    aggregate_episode_spans,
    ventilation_events,
    ventilation_runs,
)
from wardlens.plans.records import STAY_IDS
from wardlens.sources import Source, open_tables


def ventilation_method_comparison(
    spark: SparkSession, source: Source, gap: timedelta = VENTILATION_GAP
) -> DataFrame:
    """Compare the count and total hours of ventilation episodes and gap-based sessions per stay."""
    spans = materialize(aggregate_episode_spans(ventilation_events(spark, source), gap))
    duration = hundredths_of_hours("start", "end")
    periods = union_all(
        [
            build_episodes(spans, gap).select(*STAY_IDS, duration.alias("episode")),
            merge_spans(spans, STAY_IDS, gap).select(
                *STAY_IDS, duration.alias("session")
            ),
        ]
    )
    return periods.groupBy(STAY_IDS).agg(
        F.count_if(F.col("episode") > 0).alias("episodes"),
        (F.sum("episode") / 100).alias("episode_hours"),
        F.count_if(F.col("session") > 0).alias("sessions"),
        (F.sum("session") / 100).alias("session_hours"),
    )


def ventilation_gap_sensitivity(
    spark: SparkSession, source: Source, gap_hours: Sequence[int] = (6, 8, 14, 24, 48)
) -> DataFrame:
    """Compute the count, total and median duration of ventilation sessions for each gap threshold.

    Chart rows are read once: sessions for the smallest gap are merged to derive the others.
    """
    exploded_gaps = F.explode(F.lit(sorted(set(gap_hours)))).alias("gap_hours")
    base_sessions = ventilation_runs(
        open_tables(spark, source), STAY_IDS, min(gap_hours) * HOUR
    )
    gap = F.lit(HOUR) * F.col("gap_hours")
    sessions = materialize(
        merge_spans(
            base_sessions.select("*", exploded_gaps), [*STAY_IDS, "gap_hours"], gap
        )
        .select(
            "gap_hours", "stay_id", hundredths_of_hours("start", "end").alias("length")
        )
        .filter(F.col("length") > 0)
    )
    totals = (
        union_all([sessions, spark.range(1).select(exploded_gaps)])
        .groupBy("gap_hours")
        .agg(
            F.count("length").alias("sessions"),
            F.count_distinct("stay_id").alias("stays"),
            (F.zeroifnull(F.sum("length")) / 100).alias("total_hours"),
        )
    )
    session_hours = sessions.withColumn("hours", F.col("length") / 100)
    medians = exact_quantiles(
        session_hours, ["gap_hours"], "hours", {"median_hours": 0.5}
    )
    return totals.join(medians, "gap_hours", "left")
