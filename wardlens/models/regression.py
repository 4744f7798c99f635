"""Adjusted effects of age, gender, sepsis and ventilation, on each patient's first ICU stay.

All covariates are binary, so there are few covariate patterns. Spark counts the patients per
pattern, and the exact likelihood is maximised on those counts: at most 32 rows for a logistic
model, and 8 per day for a Cox model. An L2 penalty (half the sum of squared coefficients) keeps
estimates finite when a covariate is rare or separates the outcomes.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import died_in_hospital
from wardlens.functions.columns import null_as_false
from wardlens.operators.frames import materialize
from wardlens.plans.records import (
    get_first_stays,
    enrich_stays,
    with_sepsis_flag,
    with_ventilated_flag,
)
from wardlens.sources import CLINICAL_TABLES, ClinicalTables, Source, open_tables

BASE_TERMS = ["age_65", "male", "sepsis"]

MAX_NEWTON_STEPS = 200
STEP_TOLERANCE = 1e-7

# Maps coefficients to the gradient and the negated Hessian of a concave function.
Derivatives = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def mortality_odds_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Return adjusted odds ratios of hospital mortality, or no rows unless both outcomes occur."""
    terms = [*BASE_TERMS, "ventilated"]
    patients = _patients_with_ventilation(open_tables(spark, source))
    patients = patients.withColumn("died", died_in_hospital())
    patterns, (died, counts) = _count_covariate_patterns(patients, terms, ["died"])
    schema = "term string, patients long, odds_ratio double"
    if len(set(died)) < 2:
        return spark.createDataFrame([], schema)
    result = {
        "term": ["intercept", *terms],
        "patients": [counts.sum(), *(counts @ patterns)],
        "odds_ratio": np.exp(fit_logistic(patterns, died, counts)),
    }
    return spark.createDataFrame(pa.table(result), schema)


def ventilation_propensity_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's ventilation propensity score and inverse-probability weight.

    The weights balance the ventilated and unventilated groups on age, gender and sepsis. The result
    is empty unless both groups are present.
    """
    patients = _patients_with_ventilation(open_tables(spark, source))
    patients = materialize(patients.select("stay_id", "ventilated", *BASE_TERMS))
    patterns, (ventilated, counts) = _count_covariate_patterns(
        patients, BASE_TERMS, ["ventilated"]
    )
    if len(set(ventilated)) < 2:
        return spark.createDataFrame(
            [], "stay_id long, ventilated boolean, propensity double, weight double"
        )

    intercept, *slopes = fit_logistic(patterns, ventilated, counts).tolist()
    effects = (
        F.col(term).cast("int") * slope for term, slope in zip(BASE_TERMS, slopes)
    )
    log_odds = intercept + sum(effects)
    return patients.select(
        "stay_id",
        "ventilated",
        (1 / (1 + F.exp(-log_odds))).alias("propensity"),
        (1 + F.exp(F.when(F.col("ventilated"), -log_odds).otherwise(log_odds))).alias(
            "weight"
        ),
    )


def ventilation_weight_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each covariate's standardised mean difference (SMD) before and after weighting.

    An absolute SMD below 0.1 is commonly considered balanced. Both SMDs use the unweighted pooled
    standard deviation, and are null if it is 0. The result is empty unless both groups are present.
    """
    patients = _patients_with_ventilation(open_tables(spark, source))
    patterns, (ventilated, counts) = _count_covariate_patterns(
        patients, BASE_TERMS, ["ventilated"]
    )
    names = [
        f"{metric}_{stage}"
        for stage in ("before", "after")
        for metric in ("ventilated", "unventilated", "difference")
    ]
    schema = ", ".join(["term string", *(f"{name} double" for name in names)])
    if len(set(ventilated)) < 2:
        return spark.createDataFrame([], schema)

    def compute_means(weights: np.ndarray) -> np.ndarray:
        return np.array(
            [np.average(patterns, 0, weights * (ventilated == arm)) for arm in (1, 0)]
        )

    intercept, *slopes = fit_logistic(patterns, ventilated, counts)
    propensity_weights = 1 + np.exp(
        (1 - 2 * ventilated) * (intercept + patterns @ slopes)
    )
    before = compute_means(counts)
    after = compute_means(counts * propensity_weights)
    pooled_sds = np.sqrt((before * (1 - before)).mean(axis=0))
    metrics = []
    for treated, control in (before, after):
        smds = [
            diff / sd if sd else None for diff, sd in zip(treated - control, pooled_sds)
        ]
        metrics += [treated, control, pa.array(smds, pa.float64())]
    return spark.createDataFrame(
        pa.table([BASE_TERMS, *metrics], ["term", *names]), schema
    )


def survival_hazard_ratios(
    spark: SparkSession, source: Source, follow_up_days: int = 365
) -> DataFrame:
    """Return adjusted Cox hazard ratios of death within ``follow_up_days`` of first ICU admission.

    Patients whose date of death precedes that admission are excluded.
    """
    tables = open_tables(spark, source)
    days_to_death = F.col("mortality_days")
    cohort = (
        _with_base_covariates(tables, get_first_stays(tables))
        .withColumn("day", F.least(days_to_death, F.lit(follow_up_days)))
        .withColumn("died", null_as_false(days_to_death <= follow_up_days))
        .filter(F.col("day") >= 0)
    )
    patterns, (day, died, counts) = _count_covariate_patterns(
        cohort, BASE_TERMS, ["day", "died"]
    )
    result = {
        "term": BASE_TERMS,
        "patients": counts @ patterns,
        "deaths": (counts * died) @ patterns,
        "hazard_ratio": np.exp(fit_cox(patterns, day, died, counts)),
    }
    return spark.createDataFrame(pa.table(result))


def fit_logistic(x: np.ndarray, outcome: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression. Return the unpenalised intercept, then the coefficients."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])

    def compute_derivatives(beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prob = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (counts * (outcome - prob)) - penalty @ beta
        return gradient, (design.T * (counts * prob * (1 - prob))) @ design + penalty

    return _maximise_newton(compute_derivatives, design.shape[1])


def fit_cox(
    x: np.ndarray, day: np.ndarray, died: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge Cox model, using Breslow's method for ties, and return the coefficients."""
    deaths_by_day = np.bincount(day, weights=counts * died)
    death_days = np.flatnonzero(deaths_by_day)
    deaths = deaths_by_day[death_days]
    at_risk = (day >= death_days[:, None]) * counts

    def compute_derivatives(beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        risk_weights = at_risk * np.exp(x @ beta)
        risk_weights /= risk_weights.sum(axis=1, keepdims=True)
        expected = deaths @ risk_weights
        means = risk_weights @ x
        information = (x.T * expected) @ x - (means.T * deaths) @ means
        return (counts * died - expected) @ x - beta, information + np.eye(len(beta))

    return _maximise_newton(compute_derivatives, x.shape[1])


def _maximise_newton(derivatives: Derivatives, num_coefficients: int) -> np.ndarray:
    """Maximise by damped Newton steps, each of which changes a coefficient by at most 0.5."""
    beta = np.zeros(num_coefficients)
    for _ in range(MAX_NEWTON_STEPS):
        gradient, information = derivatives(beta)
        step = np.linalg.solve(information, gradient)
        step_norm = np.abs(step).max()
        beta += step / max(1.0, 2 * step_norm)
        if step_norm < STEP_TOLERANCE:
            return beta
    raise ArithmeticError(f"the fit did not converge in {MAX_NEWTON_STEPS} steps")


def _with_base_covariates(tables: ClinicalTables, stays: DataFrame) -> DataFrame:
    """Add the base covariates, keeping only stays with matching admission and patient records."""
    records = enrich_stays(
        tables, with_sepsis_flag(tables, stays), need_admission=True, need_patient=True
    )
    return records.withColumns(
        {
            "age_65": null_as_false(F.col("age") >= 65),
            "male": null_as_false(F.col("gender") == "M"),
        }
    )


def _patients_with_ventilation(tables: ClinicalTables) -> DataFrame:
    tables.opening(*CLINICAL_TABLES)
    return _with_base_covariates(
        tables, with_ventilated_flag(tables, get_first_stays(tables))
    )


def _count_covariate_patterns(
    patients: DataFrame, terms: Sequence[str], outcomes: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Group by terms and outcomes. Return the covariate matrix, then outcome and count vectors."""
    rows = sorted(patients.groupBy(*terms, *outcomes).count().collect())
    table = np.array(rows, dtype=np.int64).reshape(-1, len(terms) + len(outcomes) + 1)
    return table[:, : len(terms)], table[:, len(terms) :].T
