"""ICU stay extracts by diagnosis. An admission's diagnoses apply to all of its stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import has_multiple_codes
from wardlens.functions.terms import contains_term
from wardlens.operators.frames import sort_if
from wardlens.operators.joins import skew_aware_join
from wardlens.plans.records import (
    DIAGNOSIS_KEYS,
    STAY_IDS,
    DIAGNOSIS_TABLE_COLUMNS,
    join_stays_to_parents,
    join_diagnoses_to_dictionary,
    enrich_stays,
    with_titles,
)
from wardlens.sources import ClinicalTables, Source, open_tables


def icu_stay_diagnoses(spark: SparkSession, source: Source) -> DataFrame:
    """Join each ICU stay to its admission's diagnoses found in the dictionary, with titles."""
    tables = open_tables(spark, source)
    diagnoses = tables["diagnoses_icd"].select("hadm_id", *DIAGNOSIS_KEYS)
    stay_diagnoses = skew_aware_join(
        diagnoses, tables["icustays"].select(STAY_IDS), "hadm_id"
    )
    return with_titles(tables, stay_diagnoses).select(
        "stay_id", "subject_id", "hadm_id", *DIAGNOSIS_KEYS, "long_title"
    )


def icu_stays_by_diagnosis(
    spark: SparkSession,
    source: Source,
    diagnosis_term: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Return ICU stays with demographics, once per diagnosis row whose title contains the term.

    ``%`` and ``_`` are wildcards. Without a term, every diagnosis that has a title matches.
    ``age_at_admission`` is the unadjusted anchor age; use ``patient_age`` for the age in the year
    of admission.
    """
    tables = open_tables(spark, source).needing(
        patients="subject_id gender anchor_age dod",
        admissions="hadm_id",
        icustays="stay_id subject_id hadm_id first_careunit last_careunit intime outtime los",
        **DIAGNOSIS_TABLE_COLUMNS,
    )
    matching_codes = tables["d_icd_diagnoses"].filter(
        contains_term("long_title", diagnosis_term)
    )
    matching_diagnoses = join_diagnoses_to_dictionary(tables, matching_codes).drop(
        "seq_num"
    )
    stays = enrich_stays(tables, need_admission=True)
    all_diagnoses = tables["diagnoses_icd"].select("hadm_id", *DIAGNOSIS_KEYS)
    cohort = skew_aware_join(
        matching_diagnoses, stays, "hadm_id", origin=all_diagnoses
    ).select(
        "subject_id",
        "hadm_id",
        F.col("stay_id").alias("icustay_id"),
        "first_careunit",
        "last_careunit",
        "intime",
        "outtime",
        "los",
        "gender",
        F.col("anchor_age").alias("age_at_admission"),
        "dod",
        *DIAGNOSIS_KEYS,
        "long_title",
    )
    return sort_if(ordered, cohort, "subject_id", "intime", "icd_code")


def multi_diagnosis_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return ICU admissions with at least two distinct dictionary codes, ignoring ICD version."""
    tables = open_tables(spark, source)
    admission_flags = (
        join_diagnoses_to_dictionary(tables)
        .groupBy("hadm_id")
        .agg(has_multiple_codes().alias("several"))
    )
    return icu_admissions(tables, admission_flags.filter("several"))


def icu_admissions(tables: ClinicalTables, admissions: DataFrame) -> DataFrame:
    """Return the distinct patient and admission IDs from the ICU stays of the given admissions."""
    stays = join_stays_to_parents(
        tables, tables["icustays"], admissions, "hadm_id", "left_semi"
    )
    return stays.select("subject_id", "hadm_id").distinct()
