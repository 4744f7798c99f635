"""Per-study demographics and diagnosis extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import age_at_admission
from wardlens.operators.joins import skew_aware_join
from wardlens.plans.records import (
    DIAGNOSIS_KEYS,
    STAY_IDS,
    join_admissions_to_patients,
    join_stays_to_parents,
    with_titles,
)
from wardlens.plans.studies.requests import (
    applicable_study_ids,
    group_studies_by_patient,
    with_matching_studies,
)
from wardlens.sources import Source, open_tables


def study_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Return age, race and gender at every admission of each study's patients.

    A study with no subject list includes all patients; one listing only unknown ids includes none.
    """
    tables = open_tables(spark, source)
    patients = tables["patients"].join(
        group_studies_by_patient(tables), "subject_id", "left"
    )
    admissions = join_admissions_to_patients(tables, tables["admissions"], patients)
    return admissions.withColumn("covered_by", applicable_study_ids(tables)).select(
        F.explode("covered_by").alias("study_id"),
        "subject_id",
        "hadm_id",
        "admittime",
        age_at_admission().alias("age_admission"),
        "race",
        "gender",
    )


def study_diagnosis_search(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ICU stays and diagnoses matching each study's term, ignoring its subject list."""
    tables = open_tables(spark, source)
    stays = join_stays_to_parents(
        tables, tables["icustays"], tables["admissions"], "hadm_id", "left_semi"
    )
    diagnoses = skew_aware_join(
        tables["diagnoses_icd"].drop("seq_num"), stays.select(STAY_IDS), "hadm_id"
    )
    return with_titles(tables, with_matching_studies(tables, diagnoses)).select(
        "study_id",
        "subject_id",
        "hadm_id",
        F.col("stay_id").alias("icustay_id"),
        *DIAGNOSIS_KEYS,
        "long_title",
    )
