"""Vital-sign trends per stay, computed on readings deduplicated to one value per timestamp."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions import clinical
from wardlens.functions.columns import null_as_false
from wardlens.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    time_bucket,
    count_full_periods,
)
from wardlens.plans.records import (
    READING_KEYS,
    NORMAL_RANGE,
    SERIES_KEYS,
    get_vital_readings,
    with_vital_type,
)
from wardlens.sources import ClinicalTables, Source, open_tables

SLICE_KEYS = [*SERIES_KEYS, "slice_no"]


def vitals_rolling_baseline(
    spark: SparkSession, source: Source, lookback: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return each reading with the count, mean, min and max over the preceding ``lookback``.

    A sliding window frame would be re-aggregated for every row, which is quadratic on
    high-frequency data. Instead, time is bucketed into blocks of length ``lookback``. Each baseline
    combines two running aggregates: a prefix of the current block and a suffix of the previous one.
    """
    # Add a copy of each value (``echo``), shifted to the last timestamp whose baseline includes it.
    time = F.col("charttime")
    value = F.col("valuenum")
    null_value = F.lit(None).cast("double")
    stack_expr = F.stack(
        F.lit(2), time, value, null_value, time + F.lit(lookback), null_value, value
    )
    stacked = (
        _get_latest_values(open_tables(spark, source))
        .select(*SERIES_KEYS, stack_expr.alias("charttime", "valuenum", "echo"))
        .withColumn("block", time_bucket(time, lookback))
    )
    block_window = Window.partitionBy(*SERIES_KEYS, "block")
    prefix_window = block_window.orderBy(time).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(time.desc())

    agg_funcs = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
    partial_aggs = stacked.select(
        *SERIES_KEYS,
        time,
        value,
        *(
            agg(value).over(prefix_window).alias(f"own_{name}")
            for name, agg in agg_funcs.items()
        ),
        *(
            agg("echo").over(suffix_window).alias(f"echo_{name}")
            for name, agg in agg_funcs.items()
        ),
    )
    count = F.col("own_count") + F.col("echo_count")
    total = F.zeroifnull("own_sum") + F.zeroifnull("echo_sum")
    return partial_aggs.dropna(subset="valuenum").select(
        *SERIES_KEYS,
        time,
        value,
        count.alias("baseline_count"),
        F.try_divide(total, count).alias("baseline_mean"),
        F.least("own_min", "echo_min").alias("baseline_min"),
        F.greatest("own_max", "echo_max").alias("baseline_max"),
    )


def abnormal_vital_episodes(
    spark: SparkSession,
    source: Source,
    min_readings: int = 2,
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Find episodes of consecutive readings that are all below, or all above, the normal range.

    Each episode includes its worst value and the time of the reading that ended it, if any.
    """
    runs = _find_runs_within_slices(
        _get_sliced_values(open_tables(spark, source), slice_width)
    )

    # Only a slice's first and last runs can cross a slice boundary. Those are sorted across the
    # whole series, while interior runs stay partitioned by slice.
    interior_slice_no = F.when(
        ~F.col("is_first") & ~F.col("is_last"), F.col("slice_no")
    )
    run_window = Window.partitionBy(*SERIES_KEYS, "inside").orderBy("start")
    is_continuation = F.col("is_first") & null_as_false(
        F.lag("direction").over(run_window) == F.col("direction")
    )
    next_charttime = F.when(
        F.col("is_last"), F.lead("start").over(run_window)
    ).otherwise(F.col("next"))
    worst_value = F.when(F.col("direction") == "low", F.min("lowest")).otherwise(
        F.max("highest")
    )
    episodes = (
        runs.withColumn("inside", interior_slice_no)
        .filter("direction != 'normal' OR inside IS NULL")
        .withColumns({"opens": (~is_continuation).cast("int"), "next": next_charttime})
        .withColumn("episode_no", F.sum("opens").over(run_window))
        .filter("direction != 'normal'")
        .groupBy(*SERIES_KEYS, "inside", "episode_no", "direction")
        .agg(
            F.min("start").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.sum("readings").alias("readings"),
            worst_value.alias("worst_value"),
            F.max_by("next", "end").alias("next_charttime"),
        )
    )
    detail_cols = ["direction", "readings", "worst_value", "next_charttime"]
    sustained_episodes = episodes.filter(F.col("readings") >= min_readings)
    return sustained_episodes.select(
        *SERIES_KEYS, "episode_start", "episode_end", *detail_cols
    )


def vitals_time_weighted(
    spark: SparkSession,
    source: Source,
    max_hold: timedelta = timedelta(hours=4),
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Compute time-weighted means and hours outside the normal range.

    To avoid bias from frequent charting, each value is weighted by the time until the next reading,
    capped at ``max_hold``. The last value in a series has zero weight.
    """
    micros_to_next = F.zeroifnull(count_full_periods("charttime", "next", MICROSECOND))
    hold_micros = F.least(micros_to_next, F.lit(max_hold // MICROSECOND))
    metric_exprs = {
        "covered": F.col("held"),
        "weighted": F.col("held") * F.col("valuenum"),
        "low": F.when(clinical.is_below_normal(), F.col("held")).otherwise(0),
        "high": F.when(clinical.is_above_normal(), F.col("held")).otherwise(0),
    }

    # A slice's last value has no next reading in that slice, so its duration is computed afterwards
    # from the first reading of the next slice.
    slice_totals = (
        _get_sliced_values(open_tables(spark, source), slice_width)
        .withColumn("held", hold_micros)
        .groupBy(*SLICE_KEYS, *NORMAL_RANGE)
        .agg(
            *(F.sum(expr).alias(name) for name, expr in metric_exprs.items()),
            F.min("charttime").alias("start"),
            F.max("charttime").alias("charttime"),
            F.max_by("valuenum", "charttime").alias("valuenum"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("slice_no")
    totals = (
        slice_totals.withColumn("next", F.lead("start").over(series_window))
        .withColumn("held", hold_micros)
        .groupBy(SERIES_KEYS)
        .agg(
            *(
                F.sum(F.col(name) + expr).alias(name)
                for name, expr in metric_exprs.items()
            )
        )
    )
    micros_per_hour = HOUR / MICROSECOND
    return totals.select(
        *SERIES_KEYS,
        (F.col("covered") / micros_per_hour).alias("covered_hours"),
        F.try_divide("weighted", "covered").alias("weighted_mean"),
        (F.col("low") / micros_per_hour).alias("hours_low"),
        (F.col("high") / micros_per_hour).alias("hours_high"),
    )


def _get_latest_values(tables: ClinicalTables) -> DataFrame:
    """Deduplicate readings by stay, item and chart time, keeping the latest correction."""
    grouped = get_vital_readings(tables).groupBy(READING_KEYS)
    return grouped.agg(
        clinical.select_reading_by_precedence()["valuenum"].alias("valuenum")
    )


def _get_sliced_values(tables: ClinicalTables, slice_width: timedelta) -> DataFrame:
    """Return deduplicated values with their normal range, slice and ``next`` time in that slice."""
    slice_window = Window.partitionBy(*SLICE_KEYS).orderBy("charttime")
    readings = _get_latest_values(tables).withColumn(
        "slice_no", time_bucket("charttime", slice_width)
    )
    with_next_time = readings.withColumn("next", F.lead("charttime").over(slice_window))
    return with_vital_type(tables, with_next_time, *NORMAL_RANGE)


def _find_runs_within_slices(readings: DataFrame) -> DataFrame:
    """Find runs of readings with the same ``direction`` in each slice, including normal runs."""
    slice_window = Window.partitionBy(*SLICE_KEYS).orderBy("charttime")
    direction_changed = ~F.col("direction").eqNullSafe(F.col("direction_before"))
    return (
        readings.withColumn("direction", clinical.range_status())
        .withColumn("direction_before", F.lag("direction").over(slice_window))
        .withColumn("spell_no", F.sum(direction_changed.cast("int")).over(slice_window))
        .groupBy(*SLICE_KEYS, "spell_no", "direction")
        .agg(
            F.min("charttime").alias("start"),
            F.max("charttime").alias("end"),
            F.count("*").alias("readings"),
            F.min("valuenum").alias("lowest"),
            F.max("valuenum").alias("highest"),
            F.max("next").alias("next"),
            F.bool_or(F.col("direction_before").isNull()).alias("is_first"),
            F.bool_or(F.col("next").isNull()).alias("is_last"),
        )
    )
