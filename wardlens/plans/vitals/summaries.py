"""First-day and hourly vital-sign aggregates for each stay."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions import clinical
from wardlens.functions.times import HOUR, MICROSECOND, count_full_periods
from wardlens.plans.records import (
    SERIES_KEYS,
    join_chart_rows_to_stays,
    get_readings_by_label,
    filter_to_first_day,
    get_vital_readings,
    with_vital_type,
)
from wardlens.sources import ClinicalTables, Source, open_tables

# Maps each hourly grid column to its item label.
GRID_SIGNS = {
    "heart_rate": clinical.HEART_RATE,
    "mean_pressure": clinical.MEAN_PRESSURE,
    "breathing_rate": clinical.BREATHING_RATE,
    "oxygen_saturation": clinical.OXYGEN_SATURATION,
}

# Anchor row spacing, which caps the number of hours forward-filled from a single row.
HOURS_PER_ANCHOR = 1024


def first_day_vitals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sign's count, range, mean, first and last value in a stay's first 24 hours."""
    tables = open_tables(spark, source)
    readings = get_vital_readings(tables).select(
        *SERIES_KEYS, "charttime", "storetime", "valuenum"
    )
    earliest_first_key = F.col("intime") - F.col("charttime")
    summary = (
        filter_to_first_day(tables, readings, tables["icustays"])
        .groupBy(SERIES_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.min("valuenum").alias("min_value"),
            F.max("valuenum").alias("max_value"),
            F.avg("valuenum").alias("mean_value"),
            clinical.select_reading_by_precedence(earliest_first_key)["valuenum"].alias(
                "opening_value"
            ),
            clinical.select_reading_by_precedence("charttime")["valuenum"].alias(
                "closing_value"
            ),
        )
    )
    metric_cols = summary.columns[len(SERIES_KEYS) :]
    return with_vital_type(tables, summary).select(
        *SERIES_KEYS, "vital_type", *metric_cols
    )


def vitals_hourly_grid(
    spark: SparkSession, source: Source, signs: Mapping[str, str] = GRID_SIGNS
) -> DataFrame:
    """Compute hourly mean vital signs for every stay, forward-filling missing hours.

    The grid starts at ICU admission and includes every hour that begins before ICU discharge.
    ``signs`` maps output column names to item labels.
    """
    tables = open_tables(spark, source)
    return compute_hourly_means(tables, get_readings_by_label(tables, signs))


def compute_hourly_means(
    tables: ClinicalTables, readings: DataFrame, max_hold: timedelta | None = None
) -> DataFrame:
    """Average ``get_readings_by_label`` output by hour and forward-fill for up to ``max_hold``."""
    signs = readings.drop("stay_id", "charttime").columns
    last_hour = count_full_periods(
        "intime", F.col("outtime") - F.lit(MICROSECOND), HOUR
    )
    stays = (
        tables["icustays"]
        .filter(F.col("intime") < F.col("outtime"))
        .select("stay_id", "intime", last_hour.alias("last_hour"))
    )
    stay_readings = (
        join_chart_rows_to_stays(tables, readings, stays)
        .withColumn("hour_no", count_full_periods("intime", "charttime", HOUR))
        .filter("charttime >= intime AND hour_no <= last_hour")
    )
    anchors = stays.withColumn(
        "hour_no", F.explode(F.sequence(F.lit(0), "last_hour", F.lit(HOURS_PER_ANCHOR)))
    )
    hourly_means = (
        stay_readings.unionByName(anchors, allowMissingColumns=True)
        .groupBy(*stays.columns, "hour_no")
        .agg(*(F.avg(sign).alias(sign) for sign in signs))
    )

    # Generate missing hours by exploding the preceding row, so they are never shuffled or sorted.
    stay_window = Window.partitionBy("stay_id").orderBy("hour_no")
    running_window = stay_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expiring_signs = [] if max_hold is None else signs
    observed_hour = {
        sign: F.when(F.col(sign).isNotNull(), F.col("hour_no"))
        for sign in expiring_signs
    }
    forward_filled = hourly_means.withColumns(
        {
            "until": F.coalesce(F.lead("hour_no").over(stay_window) - 1, "last_hour"),
            **{
                sign: F.last(sign, ignorenulls=True).over(running_window)
                for sign in signs
            },
            **{
                f"{sign}_hour": F.max(observed_hour[sign]).over(running_window)
                for sign in expiring_signs
            },
        }
    )
    hour_start = (F.col("intime") + F.lit(HOUR) * F.col("hour_no")).alias("hour_start")
    grid = forward_filled.withColumn(
        "hour_no", F.explode(F.sequence("hour_no", "until"))
    )
    for sign in expiring_signs:
        is_fresh = F.col("hour_no") - F.col(f"{sign}_hour") <= max_hold // HOUR
        grid = grid.withColumn(sign, F.when(is_fresh, F.col(sign)))
    return grid.select("stay_id", "hour_no", hour_start, *signs)
