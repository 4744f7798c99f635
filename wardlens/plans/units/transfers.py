"""Track ICU stays across care units using their transfers.

A stay starts in its ``first_careunit``; null is treated as a unit of its own. A transfer is valid
if it has a non-null unit and falls strictly within the stay. Transfers with the same timestamp are
deduplicated by keeping the highest ``transfer_id``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import died_in_hospital
from wardlens.functions.columns import null_as_false
from wardlens.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    elapsed,
    epoch,
    time_bucket,
    count_full_periods,
)
from wardlens.operators.frames import materialize
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.quantiles import exact_quantiles
from wardlens.operators.ranges import range_maxima
from wardlens.operators.running import (
    max_before,
    min_after,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from wardlens.plans.records import join_stays_to_parents
from wardlens.sources import ClinicalTables, Source, open_tables

RETURN_WINDOW = timedelta(hours=48)


def careunit_transfer_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize transfer counts, timing and outcomes by origin and destination care unit.

    Bed changes within a unit are excluded. ``median_hours`` is the median continuous time in the
    origin unit, and ``returns_48h`` counts transfers followed by a return to it within 48 hours.
    """
    tables = open_tables(spark, source)
    spells = build_unit_spells(tables, tables["icustays"].dropna(subset="intime"))
    transfers = materialize(
        with_running_aggregates(
            spells,
            ["stay_id", "unit"],
            ["start"],
            _day("start"),
            back=min_after("start"),
        )
        .filter(F.col("next_unit").isNotNull())
        .withColumn("hours", elapsed("start", "end", HOUR))
    )
    flow_keys = ["unit", "next_unit"]
    stay_counts = transfers.groupBy(*flow_keys, "stay_id", "hadm_id").agg(
        F.count("*").alias("moves"),
        F.count_if(F.col("back") <= F.col("end") + F.lit(RETURN_WINDOW)).alias(
            "returns"
        ),
    )
    outcomes = tables["admissions"].select("hadm_id", "hospital_expire_flag")
    counts = (
        join_stays_to_parents(tables, stay_counts, outcomes, "hadm_id", "left")
        .groupBy(flow_keys)
        .agg(
            F.sum("moves").alias("moves"),
            F.count("*").alias("stays"),
            F.count_if(died_in_hospital()).alias("deaths"),
            F.sum("returns").alias("returns_48h"),
        )
    )
    return counts.join(
        exact_quantiles(transfers, flow_keys, "hours", {"median_hours": 0.5}), flow_keys
    ).select(
        F.col("unit.name").alias("from_careunit"),
        F.col("next_unit.name").alias("to_careunit"),
        "moves",
        "stays",
        "deaths",
        "median_hours",
        "returns_48h",
    )


def icu_stay_strain(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the number of other patients in each stay's unit: at entry, at peak and on average.

    To avoid a self-join on stays, each unit's occupancy is built from arrivals and departures as a
    step function, whose running integral yields the mean and whose range maxima yield the peak.
    """
    tables = open_tables(spark, source)
    spells = build_unit_spells(tables, tables["icustays"].filter("intime < outtime"))
    events = spells.selectExpr(
        "stay_id", "unit", "start", "stack(2, start, 1, end, -1) AS (time, sign)"
    )
    occupancy = materialize(_compute_occupancy(events))
    is_arrival = F.col("sign") == 1
    spell_stats = materialize(
        skew_aware_join(events, occupancy, ["unit", "time"])
        .groupBy("stay_id", "unit", "start")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("stop"),
            F.max(F.when(is_arrival, F.col("value"))).alias("on_arrival"),
            F.sum(-F.col("sign") * F.col("integral")).alias("area"),
            F.sum(-F.col("sign") * _microseconds("time")).alias("length"),
        )
    )
    stay_stats = spell_stats.groupBy("stay_id").agg(
        (F.min_by("on_arrival", "start") - 1).alias("entry_load"),
        F.expr("double(sum(area - length)) / double(sum(length)) AS mean_load"),
    )
    peaks = range_maxima(spell_stats, occupancy, "unit", by="stay_id")
    return stay_stats.join(peaks, "stay_id").select(
        "stay_id", "entry_load", (F.col("maximum") - 1).alias("peak_load"), "mean_load"
    )


def build_unit_spells(tables: ClinicalTables, stays: DataFrame) -> DataFrame:
    """Split stays into continuous periods per ``unit``, with ``start``, ``end`` and ``next_unit``.

    Each unit's ``name`` is wrapped in a struct to make the unit a null-safe join key.
    """
    stays = stays.select("stay_id", "hadm_id", "first_careunit", "intime", "outtime")
    transfer_time = F.col("transfertime")
    keys = ["stay_id", "hadm_id", "outtime"]
    transfers = (
        skew_aware_join(tables["transfers"].dropna(subset="careunit"), stays, "stay_id")
        .filter(
            (transfer_time > F.col("intime"))
            & ~null_as_false(transfer_time >= F.col("outtime"))
        )
        .groupBy(*keys, transfer_time)
        .agg(F.max_by("careunit", "transfer_id"))
    )
    initial_units = stays.select(*keys, "intime", "first_careunit")
    arrivals = initial_units.union(transfers).toDF(*keys, "start", "name")
    arrivals = materialize(
        arrivals.select(*keys, "start", F.struct("name").alias("unit"))
    )

    arrival = F.struct("start", "unit")
    window_args = (["stay_id"], ["start"], _day("start"))
    with_previous = with_running_aggregates(
        arrivals, *window_args, before=max_before(arrival)
    )
    unit_changes = materialize(
        with_previous.filter("before.unit IS DISTINCT FROM unit").drop("before")
    )
    return materialize(
        with_running_aggregates(
            unit_changes, *window_args, after=min_after(arrival)
        ).selectExpr(
            "stay_id",
            "hadm_id",
            "unit",
            "start",
            "coalesce(after.start, outtime) AS end",
            "after.unit AS next_unit",
        )
    )


def _compute_occupancy(events: DataFrame) -> DataFrame:
    """Compute the ``position``, updated occupancy and running integral per unit and ``time``."""
    time_micros = _microseconds("time")
    running_totals = with_running_aggregates(
        events.groupBy("unit", "time").agg(F.sum("sign").alias("change")),
        ["unit"],
        ["time"],
        _day("time"),
        position=rows_before(),
        present=sum_before("change"),
        since=sum_before(F.col("change") * time_micros),
    )
    integral = (F.col("present") * time_micros - F.col("since")).alias("integral")
    return running_totals.select(
        "unit", "time", "position", F.expr("present + change AS value"), integral
    )


def _day(time_column: str) -> Column:
    return time_bucket(time_column, DAY)


def _microseconds(time_column: str) -> Column:
    """Return epoch microseconds as a decimal.

    Large sums would overflow a long and lose precision in a double.
    """
    return count_full_periods(epoch(), time_column, MICROSECOND).cast("decimal(19, 0)")
