"""Identify sepsis phenotypes by clustering first-day vital signs."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions import clinical
from wardlens.functions.columns import clip
from wardlens.operators.frames import materialize
from wardlens.operators.quantiles import exact_quantiles
from wardlens.plans.records import (
    get_admission_ids_by_diagnosis,
    get_chart_rows,
    join_stays_to_parents,
    filter_to_first_day,
)
from wardlens.session import map_concurrently
from wardlens.sources import ClinicalTables, Source, open_tables

CLUSTERING_VITALS = {
    "heart_rate": clinical.HEART_RATE,
    "mean_pressure": clinical.MEAN_PRESSURE,
    "breathing_rate": clinical.BREATHING_RATE,
}

MAX_Z_SCORE = 3.0
N_INIT = 4
POINTS_PER_PARTITION = 200_000


def sepsis_phenotypes(
    spark: SparkSession, source: Source, phenotypes: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster sepsis stays by first-day median heart rate, blood pressure and respiratory rate.

    Runs k-means on clipped z-scores and keeps the best of several initialisations. Phenotypes are
    numbered by ascending mean heart rate. Stays missing any of the three vitals are excluded.
    """
    stays = materialize(_first_day_medians(open_tables(spark, source)))
    stays = stays.withColumn("point", _z_scores(stays))
    points = materialize(stays.groupBy("point").count())
    n_points = points.count()
    if n_points <= phenotypes:
        clustered = stays.withColumn("cluster", F.xxhash64("point"))
    else:
        model = _fit_best_kmeans(points, n_points, phenotypes, seed)
        clustered = model.transform(
            stays.withColumn("features", array_to_vector("point"))
        )

    cluster_means = (
        clustered.groupBy("cluster").agg(F.avg("heart_rate").alias("rate")).collect()
    )
    cluster_order = [
        row.cluster
        for row in sorted(cluster_means, key=lambda row: (row.rate, row.cluster))
    ]
    phenotype = F.array_position(
        F.lit(cluster_order).cast("array<long>"), F.col("cluster").cast("long")
    )
    return clustered.select(
        "stay_id", *CLUSTERING_VITALS, phenotype.cast("int").alias("phenotype")
    )


def _first_day_medians(tables: ClinicalTables) -> DataFrame:
    admissions = get_admission_ids_by_diagnosis(tables, clinical.is_sepsis())
    sepsis_stays = join_stays_to_parents(
        tables, tables["icustays"], admissions, "hadm_id", "left_semi"
    )
    chart_events = get_chart_rows(
        tables, F.col("label").isin(*CLUSTERING_VITALS.values()), "label"
    )
    chart_events = chart_events.select("stay_id", "charttime", "label", "valuenum")
    first_day = filter_to_first_day(tables, chart_events, sepsis_stays)
    pivot_cols = (
        F.max(F.when(F.col("label") == label, F.col("median"))).alias(name)
        for name, label in CLUSTERING_VITALS.items()
    )
    medians = exact_quantiles(
        first_day, ["stay_id", "label"], "valuenum", {"median": 0.5}
    )
    return medians.groupBy("stay_id").agg(*pivot_cols).dropna()


def _z_scores(stays: DataFrame) -> Column:
    """Return the clipped z-scores as an array column.

    Means and standard deviations are rounded to 12 significant digits for reproducibility.
    """
    moments = stays.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in CLUSTERING_VITALS)
    ).first()
    scores = []
    for name, vital_moments in zip(CLUSTERING_VITALS, moments):
        mean, stddev = (float(f"{moment or 0:.12g}") for moment in vital_moments)
        z_score = (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        scores.append(clip(z_score, -MAX_Z_SCORE, MAX_Z_SCORE))
    return F.array(*scores)


def _fit_best_kmeans(
    points: DataFrame, n_points: int, k: int, seed: int
) -> KMeansModel:
    # Initialisation samples by row position, so partition and sort by value for determinism.
    train_df = materialize(
        points.repartition(math.ceil(n_points / POINTS_PER_PARTITION), "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
    )

    def fit(init_index: int) -> KMeansModel:
        params = {
            "maxIter": 100,
            "tol": 1e-3,
            "initSteps": 3,
            "seed": seed * N_INIT + init_index,
        }
        return KMeans(k=k, weightCol="count", predictionCol="cluster", **params).fit(
            train_df
        )

    models = map_concurrently(points.sparkSession, fit, range(N_INIT))
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))
