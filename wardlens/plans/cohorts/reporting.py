"""Cohort attrition and baseline characteristics tables for study reports."""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import has_died, has_multiple_codes
from wardlens.functions.columns import finite_or_null
from wardlens.functions.terms import contains_term
from wardlens.operators.frames import materialize
from wardlens.operators.quantiles import exact_quantiles
from wardlens.plans.records import (
    join_stays_to_parents,
    join_diagnoses_to_dictionary,
    get_sepsis_dictionary,
    enrich_stays,
    with_sepsis_flag,
    with_ventilated_flag,
)
from wardlens.sources import Source, open_tables


def cohort_attrition(
    spark: SparkSession, source: Source, term: str = "kidney"
) -> DataFrame:
    """Count the stays and patients remaining, and the stays excluded, at each inclusion criterion.

    The steps are: 1 all ICU stays, 2 admission and patient on record, 3 sepsis, 4 multiple codes,
    5 a diagnosis title containing ``term``, 6 ventilation charted, 7 a recorded death.
    """
    tables = open_tables(spark, source)
    dictionary = get_sepsis_dictionary(tables).withColumn(
        "has_term", contains_term("long_title", term)
    )
    diagnosis_flags = (
        join_diagnoses_to_dictionary(tables, dictionary)
        .groupBy("hadm_id")
        .agg(
            F.bool_or("sepsis").alias("sepsis"),
            F.bool_or("has_term").alias("has_term"),
            has_multiple_codes().alias("several_codes"),
        )
    )
    stays = with_ventilated_flag(tables, tables["icustays"])
    stays = join_stays_to_parents(tables, stays, diagnosis_flags, "hadm_id", "left")
    criteria = [
        F.lit(True),
        F.col("has_admission") & F.col("has_patient"),
        F.col("sepsis"),
        F.col("several_codes"),
        F.col("has_term"),
        F.col("ventilated"),
        has_died(),
    ]
    return count_attrition(enrich_stays(tables, stays), criteria)


def count_attrition(stays: DataFrame, criteria: Sequence[Column]) -> DataFrame:
    """Apply inclusion criteria to stays cumulatively and return the attrition counts per step."""
    count_cols = [f"left_{step}" for step in range(len(criteria))]
    cumulative_criteria = accumulate(criteria, and_)
    per_patient = stays.groupBy("subject_id").agg(
        *(
            F.count_if(condition).alias(name)
            for condition, name in zip(cumulative_criteria, count_cols)
        )
    )
    steps = (
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.zeroifnull(F.sum(after)).alias("stays"),
            F.count_if(F.col(after) > 0).alias("patients"),
            F.zeroifnull(F.sum(before) - F.sum(after)).alias("excluded"),
        )
        for step_no, (before, after) in enumerate(
            pairwise([count_cols[0], *count_cols]), 1
        )
    )
    return per_patient.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def cohort_baseline_table(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise age, length of stay, sex and hospital mortality of ICU stays by sepsis status.

    Reports non-null and null counts, mean, sample standard deviation and exact quartiles for each
    measure.
    """
    tables = open_tables(spark, source)
    measures = {
        "age": F.col("age"),
        "los": finite_or_null("los"),
        "female": F.col("gender") == "F",
        "hospital_death": F.col("hospital_expire_flag") == 1,
    }
    stays = enrich_stays(tables, with_sepsis_flag(tables, tables["icustays"])).select(
        "sepsis",
        *(value.cast("double").alias(name) for name, value in measures.items()),
    )
    values = materialize(stays).unpivot("sepsis", list(measures), "measure", "value")

    keys = ["sepsis", "measure"]
    summary_stats = values.groupBy(keys).agg(
        F.count("value").alias("present"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
    )
    quartiles = exact_quantiles(
        values, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    return summary_stats.join(quartiles, keys, "left")
