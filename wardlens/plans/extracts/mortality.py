"""Mortality after ICU admission. Any recorded death applies to all of the patient's stays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import has_died
from wardlens.operators.frames import sort_if
from wardlens.plans.records import STAY_IDS, restrict_to_subject_stays, enrich_stays
from wardlens.sources import Source, open_tables

# The four values of mortality_status.
DIED_WITHIN = "ICU Mortality within {days} days"
DIED_BEYOND = "ICU Mortality beyond {days} days"
DIED = "ICU Patient Death"
SURVIVED = "ICU Patient No Death"


def icu_mortality_flags(
    spark: SparkSession, source: Source, subject_id: int | None = None
) -> DataFrame:
    """Return a mortality flag and days to death for each ICU stay with a matching admission.

    Days are full 24-hour periods from ICU admission to 00:00 on the date of death, so a death the
    day after a morning admission gives 0. The value is null for a hospital death without a date.
    """
    tables = open_tables(spark, source).needing(
        patients="subject_id dod",
        admissions="hadm_id hospital_expire_flag",
        icustays="stay_id subject_id hadm_id intime",
    )
    tables = restrict_to_subject_stays(tables, subject_id, "admissions")
    return enrich_stays(tables, need_admission=True).select(
        *STAY_IDS,
        "hospital_expire_flag",
        "dod",
        F.col("intime").alias("icustay_admittime"),
        has_died().cast("int").alias("mortality_flag"),
        "mortality_days",
    )


def icu_mortality(
    spark: SparkSession,
    source: Source,
    limit_days: int | None = None,
    subject_id: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Return the ICU stays of deceased patients, sorted by days to death by default.

    If ``limit_days`` is set, keep only deaths dated at most that many days after ICU admission.
    """
    deaths = icu_mortality_flags(spark, source, subject_id).filter(
        F.col("mortality_flag") == 1
    )
    if limit_days is not None:
        deaths = deaths.filter(F.col("mortality_days") <= limit_days)
    deaths_with_status = deaths.select(
        *STAY_IDS,
        "icustay_admittime",
        "dod",
        "mortality_days",
        _mortality_status(limit_days),
    )
    return sort_if(ordered, deaths_with_status, "mortality_days", "stay_id")


def icu_mortality_status(
    spark: SparkSession,
    source: Source,
    limit_days: int | None = 30,
    subject_id: int | None = None,
) -> DataFrame:
    """Label each ICU stay as survived, died within or beyond the limit, or died (date unknown)."""
    stays = icu_mortality_flags(spark, source, subject_id)
    return stays.select(*STAY_IDS, "mortality_days", _mortality_status(limit_days))


def _mortality_status(limit_days: int | None) -> Column:
    status = F.when(F.col("mortality_flag") == 0, SURVIVED)
    if limit_days is not None:
        days = F.col("mortality_days")
        status = status.when(days <= limit_days, DIED_WITHIN.format(days=limit_days))
        status = status.when(days > limit_days, DIED_BEYOND.format(days=limit_days))
    return status.otherwise(DIED).alias("mortality_status")
