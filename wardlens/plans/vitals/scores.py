"""Early-warning scores, a measure of acute illness used for risk adjustment or cohort selection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import VITAL_SIGNS
from wardlens.plans.records import get_readings_by_label
from wardlens.plans.vitals.summaries import compute_hourly_means
from wardlens.sources import Source, open_tables

# National Early Warning Score 2 bands (Royal College of Physicians, 2017). Each threshold maps to
# the points for a value above it. A value at or below the first threshold scores 3.
POINTS_BY_THRESHOLD = {
    "breathing_rate": {8: 1, 11: 0, 20: 2, 24: 3},
    "oxygen_saturation": {91: 2, 93: 1, 95: 0},
    "systolic_pressure": {90: 2, 100: 1, 110: 0, 219: 3},
    "heart_rate": {40: 1, 50: 0, 90: 1, 110: 2, 130: 3},
}
LOWEST_BAND_POINTS = 3


def early_warning_scores(
    spark: SparkSession,
    source: Source,
    alert_at: int = 5,
    max_hold: timedelta = timedelta(hours=4),
) -> DataFrame:
    """Compute each stay's peak early-warning score, first alert time and number of alert hours.

    An hour is scored if all four signs have a plausible value, forward-filled for at most
    ``max_hold``. Temperature, consciousness and oxygen therapy are excluded, so the score ranges
    from 0 to 12 and is a lower bound on the full score. It is meant for research, not patient care.
    """
    tables = open_tables(spark, source)
    signs = {name: VITAL_SIGNS[name] for name in POINTS_BY_THRESHOLD}
    readings = get_readings_by_label(
        tables, {name: sign.label for name, sign in signs.items()}
    )
    plausible_values = {
        name: F.when(F.col(name).between(sign.lowest, sign.highest), F.col(name))
        for name, sign in signs.items()
    }
    score = F.col("score")
    return (
        compute_hourly_means(tables, readings.withColumns(plausible_values), max_hold)
        .dropna()
        .withColumn("score", sum(map(_score_vital_sign, signs)))
        .groupBy("stay_id")
        .agg(
            F.count("*").alias("scored_hours"),
            F.max(F.when(F.col("hour_no") < 24, score)).alias("first_day_peak"),
            F.max(score).alias("peak"),
            F.count_if(score >= alert_at).alias("alert_hours"),
            F.min(F.when(score >= alert_at, F.col("hour_start"))).alias("first_alert"),
        )
    )


def _score_vital_sign(sign: str) -> Column:
    points = F.lit(LOWEST_BAND_POINTS)
    for threshold, band_points in POINTS_BY_THRESHOLD[sign].items():
        points = F.when(F.col(sign) > threshold, band_points).otherwise(points)
    return points
