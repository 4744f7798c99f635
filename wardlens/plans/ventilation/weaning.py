"""Ventilator weaning outcomes: ventilator-free days and ventilation restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.clinical import VENTILATION_GAP, died_in_hospital
from wardlens.functions.columns import null_as_false
from wardlens.functions.times import DAY, HOUR, elapsed, count_full_periods
from wardlens.plans.extracts.ventilation import ventilation_events, ventilation_runs
from wardlens.plans.records import enrich_stays
from wardlens.sources import Source, open_tables


def ventilator_free_days(
    spark: SparkSession, source: Source, horizon_days: int = 28
) -> DataFrame:
    """Compute the days alive and off the ventilator for each ventilated stay.

    The horizon starts at the first ventilation event, and gaps between events count as ventilated.
    A death within the horizon, or an in-hospital death with no date, results in 0 free days.
    """
    tables = open_tables(spark, source)
    ventilation_spans = (
        ventilation_events(spark, tables)
        .dropna(subset="charttime")
        .groupBy("stay_id")
        .agg(
            F.min("charttime").alias("first_event"),
            F.max("charttime").alias("last_event"),
        )
    )
    ventilated_days = count_full_periods("first_event", "last_event", DAY) + 1
    horizon_end = F.date_add(F.col("first_event").cast("date"), horizon_days)
    died = F.coalesce(F.col("dod") <= horizon_end, died_in_hospital())
    return enrich_stays(
        tables, tables["icustays"].join(ventilation_spans, "stay_id")
    ).select(
        "stay_id",
        "first_event",
        "last_event",
        ventilated_days.alias("ventilated_days"),
        died.alias("died"),
        F.when(died, 0)
        .otherwise(F.greatest(horizon_days - ventilated_days, F.lit(0)))
        .alias("free_days"),
    )


def ventilation_restarts(
    spark: SparkSession,
    source: Source,
    within_hours: float = 48,
    gap: timedelta = VENTILATION_GAP,
) -> DataFrame:
    """Return each ventilation period with the hours until the next one, flagging failed weaning.

    Periods are built per admission, so a restart in another ICU stay counts. Isolated events
    (zero-length periods) are excluded.
    """
    runs = ventilation_runs(open_tables(spark, source), ["hadm_id"], gap)
    admission_window = Window.partitionBy("hadm_id").orderBy("start")
    periods = runs.filter(F.col("start") < F.col("end")).select(
        "hadm_id",
        F.row_number().over(admission_window).cast("long").alias("period_no"),
        F.col("start").alias("ventilation_start"),
        F.col("end").alias("ventilation_end"),
        elapsed("end", F.lead("start").over(admission_window), HOUR).alias("hours_off"),
    )
    return periods.withColumn(
        "restarted", null_as_false(F.col("hours_off") <= within_hours)
    )
