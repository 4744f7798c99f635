"""Chart event profiling: volume, frequency and value distributions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.clinical import is_vital_sign
from wardlens.functions.columns import is_finite
from wardlens.functions.sketches import distinct_sketch, merged_estimate
from wardlens.functions.times import DAY, MINUTE, elapsed, time_bucket
from wardlens.operators.frames import materialize, union_all
from wardlens.operators.joins import broadcast_if_small
from wardlens.operators.quantiles import exact_quantiles
from wardlens.operators.sessions import aggregate_slice_spans
from wardlens.plans.records import SERIES_KEYS, get_chart_rows, with_vital_type
from wardlens.sources import ClinicalTables, Source, open_tables

UNIT_ITEM_KEYS = ["first_careunit", "itemid"]

# Accuracy for percentile_approx: the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def charting_coverage(
    spark: SparkSession, source: Source, slice_width: timedelta = DAY
) -> DataFrame:
    """Report charting completeness, frequency and latency per care unit and vital sign.

    Every combination of unit and vital sign is included, even if never charted. The median gap
    between a stay's events and the median delay from ``charttime`` to ``storetime`` are exact.
    """
    tables = open_tables(spark, source)
    stays = tables["icustays"].select("stay_id", "first_careunit")
    events = get_chart_rows(tables, is_vital_sign()).dropna(subset="charttime")

    slices = materialize(
        aggregate_slice_spans(events, SERIES_KEYS, "charttime", slice_width)
        .select(
            *SERIES_KEYS,
            time_bucket("start", slice_width).alias("slice_no"),
            F.lag("end")
            .over(Window.partitionBy(*SERIES_KEYS).orderBy("start"))
            .alias("time_before"),
        )
        .join(stays, "stay_id")
    )
    durations = _compute_gaps_and_delays(events, slices, slice_width)
    medians = exact_quantiles(
        durations, [*UNIT_ITEM_KEYS, "is_gap"], "minutes", {"median": 0.5}, "n"
    )
    first_slices = slices.filter(F.col("time_before").isNull())
    stay_counts = first_slices.groupBy(UNIT_ITEM_KEYS).agg(
        F.count("*").alias("charted_stays")
    )

    metrics = union_all([_cross_join_units_and_vitals(tables), stay_counts, medians])
    coverage = metrics.groupBy(UNIT_ITEM_KEYS).agg(
        F.max("stays").alias("stays"),
        F.zeroifnull(F.max("charted_stays")).alias("charted_stays"),
        F.max(F.when(F.col("is_gap"), F.col("median"))).alias("median_gap_minutes"),
        F.max(F.when(~F.col("is_gap"), F.col("median"))).alias("median_delay_minutes"),
    )
    metric_cols = coverage.columns[len(UNIT_ITEM_KEYS) :]
    return with_vital_type(tables, coverage).select(
        *UNIT_ITEM_KEYS, "vital_type", *metric_cols
    )


def approx_vital_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of each vital sign's raw values to help set plausibility limits."""
    tables = open_tables(spark, source)
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        get_chart_rows(tables, is_vital_sign())
        .filter(is_finite("valuenum"))
        .groupBy("itemid")
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("valuenum", probabilities, RANK_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    estimates = with_vital_type(tables, summaries).select(
        "*", exploded.alias("percentile", "estimate")
    )
    return estimates.select(
        "itemid", "percentile", "vital_type", "readings", "estimate"
    )


def approx_item_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count chart rows and estimate distinct patients and stays per item, per category and overall.

    Sketches are built once per item, then merged for the category and grand totals.
    """
    tables = open_tables(spark, source)
    item_stats = (
        tables["chartevents"]
        .groupBy("itemid")
        .agg(
            F.count("*").alias("chart_rows"),
            distinct_sketch("subject_id").alias("patients"),
            distinct_sketch("stay_id").alias("stays"),
        )
    )
    grain = F.when(F.grouping("category") == 1, "all").when(
        F.grouping("itemid") == 1, "category"
    )
    # A rollup of empty input has no grand total, so always include a zero-count placeholder row.
    placeholder_row = spark.range(1).selectExpr("id AS chart_rows")
    return (
        item_stats.join(
            broadcast_if_small(tables["d_items"].select("itemid", "category")), "itemid"
        )
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("category", "itemid")
        .agg(
            grain.otherwise("item").alias("grain"),
            F.sum("chart_rows").alias("chart_rows"),
            merged_estimate("patients").alias("patients"),
            merged_estimate("stays").alias("stays"),
        )
        .filter("chart_rows > 0 OR grain = 'all'")
        .select("grain", "category", "itemid", "chart_rows", "patients", "stays")
    )


def _cross_join_units_and_vitals(tables: ClinicalTables) -> DataFrame:
    """Return one row per care unit and vital sign, with the unit's stay count."""
    vital_items = (
        tables["d_items"].filter(is_vital_sign()).agg(F.collect_list("itemid")).scalar()
    )
    return (
        tables["icustays"]
        .groupBy("first_careunit")
        .agg(F.count("*").alias("stays"))
        .withColumn("items", vital_items)
        .select("first_careunit", "stays", F.explode("items").alias("itemid"))
    )


def _compute_gaps_and_delays(
    events: DataFrame, slices: DataFrame, width: timedelta
) -> DataFrame:
    """Compute gaps between distinct chart times and storage delays in ``minutes``, weighted by ``n``.

    Events are sorted within each slice. The join to ``slices`` supplies the care unit and the
    previous slice's last timestamp.
    """
    slice_window = Window.partitionBy(*SERIES_KEYS, "slice_no").orderBy("charttime")
    previous_time = F.coalesce(F.lag("charttime").over(slice_window), "time_before")
    unpivot_expr = (
        "stack(2, true, gap, 1L, false, delay, count) AS (is_gap, minutes, n)"
    )
    return (
        events.groupBy(*SERIES_KEYS, "charttime", "storetime")
        .count()
        .withColumn("slice_no", time_bucket("charttime", width))
        .join(slices.hint("merge"), [*SERIES_KEYS, "slice_no"])
        .withColumn("gap", F.nullifzero(elapsed(previous_time, "charttime", MINUTE)))
        .withColumn("delay", elapsed("charttime", "storetime", MINUTE))
        .selectExpr(*UNIT_ITEM_KEYS, unpivot_expr)
    )
