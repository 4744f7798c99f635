"""Compare an admission's diagnoses with the patient's history and with other patients."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.times import DAY, time_bucket
from wardlens.operators.frames import materialize, union_all
from wardlens.operators.neighbours import find_nearest_sets
from wardlens.operators.running import sum_before, with_running_aggregates
from wardlens.operators.sessions import sessionize
from wardlens.plans.comorbidity.networks import build_indexed_dictionary
from wardlens.plans.records import (
    DIAGNOSIS_KEYS,
    get_icu_admission_ids,
    join_stays_to_parents,
    join_diagnoses_to_dictionary,
    get_sepsis_dictionary,
)
from wardlens.sources import Source, open_tables


def prior_diagnosis_history(
    spark: SparkSession, source: Source, lookback: timedelta = timedelta(days=365)
) -> DataFrame:
    """Count each ICU stay's prior admissions and prior, known and new diagnoses over ``lookback``.

    A patient's records of each diagnosis are sessionized into runs with a maximum gap of
    ``lookback``. The diagnosis is new at the start of a run and stays in the history until
    ``lookback`` after the run ends. A running sum over these boundaries avoids a self-join.
    """
    tables = open_tables(spark, source)
    admissions = tables["admissions"].select("hadm_id", "subject_id", "admittime")
    admission_diagnoses = materialize(
        join_diagnoses_to_dictionary(tables, get_sepsis_dictionary(tables))
        .select("hadm_id", *DIAGNOSIS_KEYS, "sepsis")
        .distinct()
        .join(admissions, "hadm_id")
    )
    runs = materialize(
        sessionize(
            admission_diagnoses,
            ["subject_id", *DIAGNOSIS_KEYS, "sepsis"],
            "admittime",
            lookback,
        )
    )

    onsets = runs.selectExpr(
        "subject_id", *DIAGNOSIS_KEYS, "start AS admittime", "true AS is_new"
    )
    diagnosis_counts = (
        admission_diagnoses.join(
            onsets, ["subject_id", *DIAGNOSIS_KEYS, "admittime"], "left"
        )
        .groupBy("hadm_id")
        .agg(
            F.count_if(F.col("is_new").isNull()).alias("known_diagnoses"),
            F.count("is_new").alias("new_diagnoses"),
        )
    )
    history = _count_history_at_admissions(admissions, runs, lookback)
    enriched = admissions.join(history, ["subject_id", "admittime"]).join(
        diagnosis_counts, "hadm_id", "left"
    )
    stays = tables["icustays"].select("stay_id", "hadm_id")
    return join_stays_to_parents(tables, stays, enriched, "hadm_id").select(
        "stay_id",
        "prior_admissions",
        "prior_diagnoses",
        F.zeroifnull("known_diagnoses").alias("known_diagnoses"),
        F.zeroifnull("new_diagnoses").alias("new_diagnoses"),
        (F.col("prior_sepsis") > 0).alias("prior_sepsis"),
    )


def similar_admissions(
    spark: SparkSession,
    source: Source,
    places: int = 3,
    orders: int = 32,
    reach: int = 64,
) -> DataFrame:
    """Find each ICU admission's nearest neighbours by diagnosis set among other patients.

    Jaccard similarities are exact, but the search is approximate. Admissions are sorted in several
    ``orders`` that bring similar ones together, and compared with all within ``reach`` positions.
    The work per admission is therefore fixed, and raising either parameter improves recall.
    """
    tables = open_tables(spark, source)
    diagnoses = (
        join_diagnoses_to_dictionary(tables, build_indexed_dictionary(tables))
        .groupBy("hadm_id")
        .agg(F.collect_set("diagnosis_no").alias("items"))
    )
    diagnosis_sets = (
        tables["admissions"]
        .join(get_icu_admission_ids(tables), "hadm_id")
        .join(diagnoses, "hadm_id")
        .selectExpr("hadm_id AS id", "subject_id AS owner", "items")
    )
    neighbours = find_nearest_sets(diagnosis_sets, places, orders, reach)
    return neighbours.withColumnsRenamed(
        {"id": "hadm_id", "partner": "similar_hadm_id"}
    )


def _count_history_at_admissions(
    admissions: DataFrame, runs: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count admissions, diagnoses and sepsis diagnoses in the lookback before each timestamp."""
    count_cols = ["prior_admissions", "prior_diagnoses", "prior_sepsis"]
    spans = union_all(
        [
            admissions.selectExpr(
                "subject_id",
                "admittime AS start",
                "admittime AS end",
                "1 AS prior_admissions",
            ),
            runs.selectExpr(
                "subject_id",
                "start",
                "end",
                "1 AS prior_diagnoses",
                "int(sepsis) AS prior_sepsis",
            ),
        ]
    )
    boundaries = F.stack(
        F.lit(2), "start", F.lit(1), F.col("end") + F.lit(lookback), F.lit(-1)
    )
    deltas = (
        spans.select("subject_id", *count_cols, boundaries.alias("admittime", "sign"))
        .groupBy("subject_id", "admittime")
        .agg(
            *(
                F.sum(F.col(name) * F.col("sign")).alias(f"{name}_change")
                for name in count_cols
            )
        )
    )
    running_totals = {name: sum_before(f"{name}_change") for name in count_cols}
    return with_running_aggregates(
        deltas,
        ["subject_id"],
        ["admittime"],
        time_bucket("admittime", DAY),
        **running_totals,
    )
