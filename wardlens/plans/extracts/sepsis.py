"""Sepsis cohorts. Sepsis is identified by diagnosis title rather than by a list of ICD codes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import diagnosis_key, is_sepsis
from wardlens.functions.terms import contains_term
from wardlens.operators.frames import sort_if
from wardlens.operators.joins import broadcast_if_small
from wardlens.plans.extracts.diagnoses import icu_admissions
from wardlens.plans.records import (
    STAY_IDS,
    DIAGNOSIS_TABLE_COLUMNS,
    get_admission_ids_by_diagnosis,
    join_stays_to_parents,
    join_diagnoses_to_dictionary,
    restrict_to_subject_stays,
    get_sepsis_dictionary,
)
from wardlens.sources import ClinicalTables, Source, open_tables


def sepsis_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return ICU admissions with a sepsis diagnosis."""
    tables = open_tables(spark, source)
    return icu_admissions(tables, get_admission_ids_by_diagnosis(tables, is_sepsis()))


def sepsis_multi_diagnosis(
    spark: SparkSession,
    source: Source,
    subject_id: int | None = None,
    required_diagnosis: str | None = None,
    keep_all_diagnoses: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Return ICU stays with sepsis and multiple distinct codes, with their diagnoses as arrays.

    If ``required_diagnosis`` is set, at least one title must contain it, and the count and arrays
    include only matching diagnoses unless ``keep_all_diagnoses`` is set. The three arrays are
    deduplicated and sorted independently, so their elements do not align by position.
    """
    tables = open_tables(spark, source).needing(
        icustays=" ".join(STAY_IDS), **DIAGNOSIS_TABLE_COLUMNS
    )
    tables = restrict_to_subject_stays(tables, subject_id, "diagnoses_icd")
    diagnosis_lists = _aggregate_diagnosis_lists(
        tables, required_diagnosis, keep_all_diagnoses
    )
    num_diagnoses = F.size("icd_codes").cast("long").alias("num_diagnoses")
    cohort = join_stays_to_parents(
        tables, tables["icustays"], diagnosis_lists, "hadm_id"
    ).select(*STAY_IDS, num_diagnoses, "icd_codes", "icd_versions", "long_titles")
    return sort_if(ordered, cohort, *STAY_IDS)


def sepsis_required_diagnosis(
    spark: SparkSession,
    source: Source,
    term: str = "kidney",
    subject_id: int | None = None,
) -> DataFrame:
    """Return multi-diagnosis sepsis stays with a given diagnosis, listing only the matches."""
    return sepsis_multi_diagnosis(spark, source, subject_id, term)


def sepsis_with_comorbidity(
    spark: SparkSession,
    source: Source,
    term: str = "kidney",
    subject_id: int | None = None,
) -> DataFrame:
    """Return multi-diagnosis sepsis stays with a given diagnosis, listing all their diagnoses."""
    return sepsis_multi_diagnosis(
        spark, source, subject_id, term, keep_all_diagnoses=True
    )


def _aggregate_diagnosis_lists(
    tables: ClinicalTables, term: str | None, keep_all: bool
) -> DataFrame:
    """Collect ICD codes, versions and titles into arrays for each qualifying admission.

    This requires one shuffle, with set sizes bounded by the dictionary. Titles are joined only for
    sepsis admissions, and the second aggregation reuses the partitioning of the first.
    """
    matches_term = F.lit(True) if term is None else contains_term("long_title", term)
    dictionary = get_sepsis_dictionary(tables).withColumns(
        {"required": matches_term, "name": diagnosis_key()}
    )

    def collect_sorted_set(column: str) -> Column:
        included_value = F.when(F.col("required") | F.lit(keep_all), F.col(column))
        return F.sort_array(F.collect_set(included_value)).alias(f"{column}s")

    return (
        join_diagnoses_to_dictionary(tables, dictionary)
        .groupBy("hadm_id")
        .agg(
            F.collect_set("name").alias("names"),
            (F.bool_or("sepsis") & F.bool_or("required")).alias("has_titles"),
        )
        .filter("has_titles")
        .select("hadm_id", F.explode("names").alias("name"))
        .join(broadcast_if_small(dictionary), "name")
        .groupBy("hadm_id")
        .agg(
            F.size(F.collect_set("icd_code")).alias("all_codes"),
            *map(collect_sorted_set, ["icd_code", "icd_version", "long_title"]),
        )
        .filter(F.col("all_codes") > 1)
    )
