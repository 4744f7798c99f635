"""Cluster bootstrap confidence intervals for mortality, allowing for multiple stays per patient."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import died_in_hospital
from wardlens.plans.records import join_stays_to_parents
from wardlens.sources import Source, open_tables

INTERVAL_SCHEMA = (
    "first_careunit string, stays long, patients long, "
    "rate double, rate_low double, rate_high double"
)


def mortality_bootstrap_interval(
    spark: SparkSession, source: Source, resamples: int = 2_000, seed: int = 0
) -> DataFrame:
    """Compute hospital mortality per care unit with a 95% patient-level bootstrap interval.

    Patients with the same stay and death counts are interchangeable, so Spark builds a histogram of
    (stays, deaths) pairs and each resample is one multinomial draw from it. This is equivalent to
    resampling with replacement, at a cost that does not grow with the number of patients.
    """

    def compute_interval(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values(["stays", "deaths"])
        counts = histogram["count"].to_numpy()
        deaths_and_stays = histogram[["deaths", "stays"]].to_numpy()
        n_patients = counts.sum()
        rng = np.random.default_rng([seed, zlib.crc32(repr(key[0]).encode())])
        probabilities = counts / n_patients
        samples = np.array(
            [
                rng.multinomial(n_patients, probabilities) @ deaths_and_stays
                for _ in range(resamples)
            ]
        )
        low, high = np.percentile(samples[:, 0] / samples[:, 1], [2.5, 97.5])
        n_deaths, n_stays = counts @ deaths_and_stays
        return pd.DataFrame(
            [(key[0], n_stays, n_patients, n_deaths / n_stays, low, high)]
        )

    tables = open_tables(spark, source)
    outcomes = tables["admissions"].select("hadm_id", "hospital_expire_flag")
    return (
        join_stays_to_parents(tables, tables["icustays"], outcomes, "hadm_id")
        .groupBy("first_careunit", "subject_id")
        .agg(
            F.count("*").alias("stays"), F.count_if(died_in_hospital()).alias("deaths")
        )
        .groupBy("first_careunit", "stays", "deaths")
        .count()
        .groupBy("first_careunit")
        .applyInPandas(compute_interval, INTERVAL_SCHEMA)
    )
