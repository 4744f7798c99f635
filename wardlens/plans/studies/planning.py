"""Feasibility counts and cohort overlap estimates for study planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import days_to_death, has_died, is_vital_sign
from wardlens.functions.sketches import (
    distinct_sketch,
    intersection_estimate,
    union_estimate,
)
from wardlens.operators.frames import materialize, union_all
from wardlens.operators.joins import broadcast_if_small
from wardlens.plans.extracts.vital_signs import is_vital_type
from wardlens.plans.records import DIAGNOSIS_KEYS, get_chart_rows, join_stays_to_parents
from wardlens.plans.studies.requests import (
    applicable_study_ids,
    group_studies_by_patient,
    tag_entries,
    with_matching_studies,
)
from wardlens.sources import CLINICAL_TABLES, ClinicalTables, Source, open_tables

SKETCHES_PER_BLOCK = 64


def study_feasibility(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stays, patients, deaths and vital-sign rows that match each study's criteria.

    A study includes its patients' stays whose admission matches its diagnosis term. Deaths are
    counted within ``limit_days``, or at any time if that is null. All large joins run before stays
    are exploded to one row per study.
    """
    tables = open_tables(spark, source).opening(
        *CLINICAL_TABLES, "studies", "study_subjects"
    )
    matches = (
        _match_diagnoses_to_studies(tables)
        .groupBy("hadm_id")
        .agg(F.collect_set("study_id").alias("found_by"))
    )
    admissions = tables["admissions"].drop("subject_id").join(matches, "hadm_id")
    patients = tables["patients"].join(
        group_studies_by_patient(tables), "subject_id", "full"
    )
    stays = tables["icustays"].join(
        _count_vital_rows_by_item(tables), "stay_id", "left"
    )
    stays = join_stays_to_parents(tables, stays, admissions, "hadm_id")
    study_stays = (
        join_stays_to_parents(tables, stays, patients, "subject_id", "left")
        .withColumn("covered_by", applicable_study_ids(tables))
        .withColumn("study_id", F.explode(F.array_intersect("found_by", "covered_by")))
        .join(broadcast_if_small(_get_study_items(tables)), "study_id")
    )
    limit_days = F.col("limit_days")
    died = F.when(limit_days.isNull(), has_died()).otherwise(
        days_to_death() <= limit_days
    )
    vital_row_count = F.aggregate(
        "items",
        F.lit(0).cast("long"),
        lambda acc, item: acc + F.zeroifnull(F.try_element_at("rows_by_item", item)),
    )
    counts = study_stays.groupBy("study_id").agg(
        F.count("*").alias("stays"),
        F.count_distinct("subject_id").alias("patients"),
        F.count_if(died).alias("deaths"),
        F.sum(vital_row_count).alias("vital_rows"),
    )
    return (
        tables["studies"].select("study_id").join(counts, "study_id", "left").fillna(0)
    )


def approx_cohort_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the patient overlap between the diagnosis cohorts of every pair of studies.

    Each cohort is reduced to a fixed-size theta sketch, and only sketches are compared. They are
    joined block by block, so none is broadcast and no task holds more than two blocks.
    """
    tables = open_tables(spark, source)
    members = (
        tables["admissions"]
        .join(
            _match_diagnoses_to_studies(tables)
            .select("hadm_id", "study_id")
            .distinct(),
            "hadm_id",
        )
        .select("study_id", "subject_id")
        .unionByName(tables["studies"].select("study_id"), allowMissingColumns=True)
    )
    sketches = materialize(
        members.groupBy("study_id").agg(distinct_sketch("subject_id"))
    )
    num_blocks = 1 + sketches.count() // SKETCHES_PER_BLOCK

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return sketches.toDF(f"study_{side}", side).select(
            "*",
            F.pmod(F.hash(f"study_{side}"), F.lit(num_blocks)).alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
                f"block_{other_side}"
            ),
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["block_a", "block_b"]
    )
    return pairs.filter("study_a < study_b").select(
        "study_a",
        "study_b",
        F.theta_sketch_estimate("a").alias("patients_a"),
        F.theta_sketch_estimate("b").alias("patients_b"),
        union_estimate("a", "b").alias("patients_either"),
        intersection_estimate("a", "b").alias("patients_both"),
    )


def _match_diagnoses_to_studies(tables: ClinicalTables) -> DataFrame:
    return with_matching_studies(
        tables, tables["diagnoses_icd"].select("hadm_id", *DIAGNOSIS_KEYS)
    )


def _get_study_items(tables: ClinicalTables) -> DataFrame:
    """Return each study's ``limit_days`` and its requested vital-sign ``items``, if any."""
    studies = tables["studies"]
    batches = tag_entries(
        tables["d_items"], studies.select("study_id", "vital_type"), is_vital_type
    )
    items = (
        union_all(batches)
        .groupBy("study_id")
        .agg(F.collect_list("itemid").alias("items"))
    )
    return studies.select("study_id", "limit_days").join(items, "study_id", "left")


def _count_vital_rows_by_item(tables: ClinicalTables) -> DataFrame:
    """Return a map from vital-sign item to chart row count for each stay."""
    counts = (
        get_chart_rows(tables, is_vital_sign()).groupBy("stay_id", "itemid").count()
    )
    rows_by_item = F.map_from_entries(F.collect_list(F.struct("itemid", "count")))
    return counts.groupBy("stay_id").agg(rows_by_item.alias("rows_by_item"))
