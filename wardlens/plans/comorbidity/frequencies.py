"""Frequencies of individual diagnoses and diagnosis combinations."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.clinical import diagnosis_key, died_in_hospital, is_sepsis
from wardlens.operators.frames import materialize
from wardlens.plans.records import (
    DIAGNOSIS_KEYS,
    get_admission_ids_by_diagnosis,
    get_icu_admission_ids,
    join_stays_to_parents,
    join_diagnoses_to_dictionary,
    get_sepsis_dictionary,
    with_membership_flag,
    with_titles,
)
from wardlens.sources import Source, open_tables


def sepsis_comorbidity_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each non-sepsis diagnosis's 2x2 table and odds ratio with sepsis in ICU admissions.

    The Haldane correction adds 0.5 to each cell, so the ratio is always finite.
    """
    tables = open_tables(spark, source)
    sepsis_ids = get_admission_ids_by_diagnosis(tables, is_sepsis())
    population = materialize(
        with_membership_flag(get_icu_admission_ids(tables), sepsis_ids, "sepsis")
    )
    count_exprs = [
        F.count_if("sepsis").alias("sepsis_with"),
        F.count_if(~F.col("sepsis")).alias("other_with"),
    ]
    sepsis_total, non_sepsis_total = population.agg(*count_exprs).first()

    counts = (
        join_diagnoses_to_dictionary(
            tables, tables["d_icd_diagnoses"].filter(~is_sepsis())
        )
        .select("hadm_id", *DIAGNOSIS_KEYS)
        .distinct()
        .join(population, "hadm_id")
        .groupBy(DIAGNOSIS_KEYS)
        .agg(*count_exprs)
        .withColumn("sepsis_without", sepsis_total - F.col("sepsis_with"))
        .withColumn("other_without", non_sepsis_total - F.col("other_with"))
    )
    cells = ["sepsis_with", "sepsis_without", "other_with", "other_without"]
    a, b, c, d = (F.col(cell) + 0.5 for cell in cells)
    return with_titles(tables, counts).select(
        *DIAGNOSIS_KEYS, "long_title", *cells, (a * d / (b * c)).alias("odds_ratio")
    )


def top_diagnoses_by_careunit(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return each care unit's most common principal diagnoses, with stay and hospital death counts."""
    tables = open_tables(spark, source)
    principal_diagnoses = (
        join_diagnoses_to_dictionary(tables)
        .filter(F.col("seq_num") == 1)
        .select("hadm_id", *DIAGNOSIS_KEYS)
        .distinct()
        .join(
            tables["admissions"].select("hadm_id", "hospital_expire_flag"),
            "hadm_id",
            "left",
        )
    )
    rank_window = Window.partitionBy("first_careunit").orderBy(
        F.desc("stays"), "icd_version", "icd_code"
    )
    top_diagnoses = (
        join_stays_to_parents(
            tables, tables["icustays"], principal_diagnoses, "hadm_id"
        )
        .groupBy("first_careunit", *DIAGNOSIS_KEYS)
        .agg(
            F.count("*").alias("stays"),
            F.count_if(died_in_hospital()).alias("hospital_deaths"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return with_titles(tables, top_diagnoses).select(
        "first_careunit",
        "place",
        *DIAGNOSIS_KEYS,
        "long_title",
        "stays",
        "hospital_deaths"
    )


def frequent_diagnosis_sets(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.005,
    min_admissions: int = 3,
    max_size: int = 5,
) -> DataFrame:
    """Mine frequent diagnosis itemsets from ICU admissions with sepsis.

    Each admission is treated as a sequence of one itemset. Unlike FP-growth, Spark's PrefixSpan
    stops at ``max_size`` and keeps splitting a common diagnosis's admissions until they fit a task.
    """
    tables = open_tables(spark, source)
    admissions = materialize(
        join_diagnoses_to_dictionary(tables, get_sepsis_dictionary(tables))
        .groupBy("hadm_id")
        .agg(
            F.collect_set(diagnosis_key()).alias("diagnoses"),
            F.bool_or("sepsis").alias("sepsis"),
        )
        .filter("sepsis")
        .join(get_icu_admission_ids(tables), "hadm_id")
        .select(F.array("diagnoses").alias("sequence"))
    )
    num_admissions = admissions.count()
    min_count = max(
        min_admissions, math.ceil(Fraction(str(min_support)) * num_admissions), 1
    )
    # PrefixSpan rounds support * num_admissions up; subtracting 0.5 makes that exactly min_count.
    support = min((min_count - 0.5) / max(num_admissions, 1), 1.0)
    prefix_span = PrefixSpan(minSupport=support, maxPatternLength=max_size)
    patterns = prefix_span.findFrequentSequentialPatterns(
        admissions.filter(F.lit(min_count <= num_admissions))
    )
    itemset = F.sort_array(F.flatten("sequence"))
    return patterns.select(
        F.array_join(itemset, ",").alias("diagnoses"),
        F.size(itemset).alias("set_size"),
        F.col("freq").alias("admission_count"),
        F.try_divide("freq", F.lit(num_admissions)).alias("support"),
    )
