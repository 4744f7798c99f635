"""Vital signs before and during ventilation periods.

Readings are joined to periods on both the stay and the time slice. This turns a range join into an
equi-join and spreads a long stay over many tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.clinical import VENTILATION_GAP, select_reading_by_precedence
from wardlens.functions.times import MINUTE, elapsed, time_bucket
from wardlens.operators.frames import materialize, estimate_num_partitions
from wardlens.operators.screening import filter_possible_matches
from wardlens.plans.extracts.ventilation import ventilation_runs
from wardlens.plans.records import SERIES_KEYS, get_vital_readings, with_vital_type
from wardlens.sources import Source, open_tables

STAY_SLICE_KEYS = ["stay_id", "slice_no"]


def vitals_before_ventilation(
    spark: SparkSession, source: Source, gap: timedelta = VENTILATION_GAP
) -> DataFrame:
    """Return each vital sign's latest value before each ventilation start (unbounded lookback)."""
    tables = open_tables(spark, source)
    starts = materialize(
        ventilation_runs(tables, ["stay_id"], gap).select("stay_id", "start")
    )
    readings = get_vital_readings(tables)
    num_partitions = estimate_num_partitions(readings)

    def repartition_by_slice(df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn("slice_no", time_bucket(time_col, gap)).repartition(
            num_partitions, *STAY_SLICE_KEYS
        )

    # A slice has at most one start, so only the latest reading on each side of it is needed.
    # The join and the aggregation share one shuffle, and only the aggregation sorts the readings.
    candidates = materialize(
        repartition_by_slice(
            filter_possible_matches(readings, starts, ["stay_id"]), "charttime"
        )
        .join(
            repartition_by_slice(starts, "start").hint("shuffle_hash"),
            STAY_SLICE_KEYS,
            "left",
        )
        .groupBy(*SERIES_KEYS, "slice_no", F.col("charttime") < F.col("start"))
        .agg(select_reading_by_precedence("charttime").alias("reading"))
        .select(*SERIES_KEYS, "reading")
    )
    starts_by_series = candidates.select(SERIES_KEYS).distinct().join(starts, "stay_id")
    asof_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.coalesce("start", "reading.charttime"), F.col("start").isNull()
    )
    asof_matches = (
        candidates.unionByName(starts_by_series, allowMissingColumns=True)
        .repartition(num_partitions, *SERIES_KEYS)
        .withColumn("reading", F.last("reading", ignorenulls=True).over(asof_window))
        .filter("start IS NOT NULL AND reading IS NOT NULL")
    )
    return with_vital_type(tables, asof_matches).select(
        "stay_id",
        F.col("start").alias("ventilation_start"),
        "itemid",
        "vital_type",
        "reading.charttime",
        "reading.valuenum",
        elapsed("reading.charttime", "start", MINUTE).alias("minutes_before"),
    )


def vitals_during_ventilation(
    spark: SparkSession, source: Source, gap: timedelta = VENTILATION_GAP
) -> DataFrame:
    """Compute each vital sign's count, min, mean and max per continuous ventilation period."""
    tables = open_tables(spark, source)
    covered_slices = F.explode(
        F.sequence(time_bucket("start", gap), time_bucket("end", gap))
    )
    periods = (
        ventilation_runs(tables, ["stay_id"], gap)
        .filter(F.col("start") < F.col("end"))
        .withColumn("slice_no", covered_slices)
        .withColumnsRenamed({"start": "ventilation_start", "end": "ventilation_end"})
    )
    return (
        get_vital_readings(tables)
        .withColumn("slice_no", time_bucket("charttime", gap))
        .join(periods, STAY_SLICE_KEYS)
        .filter("charttime BETWEEN ventilation_start AND ventilation_end")
        .groupBy("stay_id", "ventilation_start", "ventilation_end", "itemid")
        .agg(
            F.count("*").alias("readings"),
            F.min("valuenum").alias("min_value"),
            F.avg("valuenum").alias("mean_value"),
            F.max("valuenum").alias("max_value"),
        )
    )
