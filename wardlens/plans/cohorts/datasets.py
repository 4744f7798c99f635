"""Analysis tables with one row per ICU stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import HEART_RATE, VENTILATION_GAP
from wardlens.functions.columns import is_finite
from wardlens.functions.times import DAY, HOUR, elapsed, time_bucket
from wardlens.operators.running import max_before, rows_before, with_running_aggregates
from wardlens.plans.extracts.sepsis import sepsis_multi_diagnosis
from wardlens.plans.extracts.ventilation import ventilation_runs
from wardlens.plans.records import get_chart_rows, enrich_stays
from wardlens.sinks.folders import Folder, Location
from wardlens.sinks.stored_table import publish
from wardlens.sources import CLINICAL_TABLES, Source, open_tables


def icu_stay_detail(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Return every ICU stay with demographics, outcome and a per-patient sequence number.

    ``stay_seq`` is ordered by entry time, nulls last. ``hours_since_previous`` is measured from the
    previous stay's exit, so it is negative when stays overlap. The result overwrites the table at
    ``output``.
    """
    tables = open_tables(spark, source)
    # Stays with a null entry time sort last, ordered by stay_id, so bucket them by ID range.
    bucket = F.coalesce(time_bucket("intime", DAY), F.shiftright("stay_id", 20) + 2**62)
    sort_key = F.struct(F.col("intime").isNull(), "intime", "stay_id", "outtime")
    sequenced = with_running_aggregates(
        tables["icustays"],
        ["subject_id"],
        ["intime", "stay_id"],
        bucket,
        earlier_stays=rows_before(),
        previous=max_before(sort_key),
    )
    detail = enrich_stays(tables, sequenced).select(
        "stay_id",
        "subject_id",
        "hadm_id",
        "intime",
        "los",
        "gender",
        "dod",
        "race",
        "hospital_expire_flag",
        F.col("age").alias("age_admission"),
        (F.col("earlier_stays") + 1).alias("stay_seq"),
        elapsed("previous.outtime", "intime", HOUR).alias("hours_since_previous"),
    )
    return publish(detail, Folder.for_output(spark, output, "icu-stay-detail"))


def sepsis_study_dataset(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Return multi-diagnosis sepsis stays with demographics, heart rate, ventilation and survival.

    Chart rows are aggregated to one row per stay before joining to the cohort, which avoids skew
    from heavily charted stays. The result overwrites the table at ``output``.
    """
    tables = open_tables(spark, source).opening(*CLINICAL_TABLES)
    cohort = sepsis_multi_diagnosis(spark, tables, ordered=False).select(
        "stay_id", "num_diagnoses"
    )
    heart_rates = (
        get_chart_rows(tables, F.col("label") == HEART_RATE)
        .filter(is_finite("valuenum"))
        .groupBy("stay_id")
        .agg(F.avg("valuenum").alias("mean_heart_rate"))
    )
    ventilation = (
        ventilation_runs(tables, ["stay_id"], VENTILATION_GAP)
        .groupBy("stay_id")
        .agg(F.sum(elapsed("start", "end", HOUR)).alias("hours"))
    )
    stays = (
        tables["icustays"]
        .join(cohort, "stay_id")
        .join(heart_rates, "stay_id", "left")
        .join(ventilation, "stay_id", "left")
    )
    dataset = enrich_stays(tables, stays).select(
        "stay_id",
        "subject_id",
        "hadm_id",
        "gender",
        "race",
        F.col("age").alias("age_admission"),
        "num_diagnoses",
        "mean_heart_rate",
        F.zeroifnull("hours").alias("ventilation_hours"),
        "mortality_days",
    )
    return publish(dataset, Folder.for_output(spark, output, "sepsis-study-dataset"))
