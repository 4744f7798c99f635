"""Multiple imputation of missing first-day vital signs.

Uses expectation-maximisation with bootstrapping (Honaker and King, 2010), assuming the vitals are
jointly normal given the predictors. Each draw fits the model to its own random reweighting of the
patients to capture parameter uncertainty, then samples each stay's missing vitals conditional on
its observed ones to capture uncertainty in the values.

Spark aggregates the cross-products for each draw and missingness pattern in one pass. Fitting needs
only those sums, at most 32 small matrices per draw. Sampling then runs in Spark.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import VITAL_SIGNS
from wardlens.functions.clinical import died_in_hospital
from wardlens.functions.columns import ColumnOrName, clip
from wardlens.models.features import TYPICAL_AGE, first_day_features
from wardlens.operators.frames import materialize
from wardlens.sources import Source, open_tables

# A stay's vector holds the predictors (intercept, age, male, ventilated, died) followed by the
# vitals, each centred on its typical value, or 0 if it is missing.
N_PREDICTORS = 5
N_VARIABLES = N_PREDICTORS + len(VITAL_SIGNS)

# A prior weighted as one stay keeps the model well-defined if a vital is rarely or never charted.
PRIOR_COVARIANCE = np.diag(
    [((sign.highest - sign.lowest) / 15) ** 2 for sign in VITAL_SIGNS.values()]
)

MAX_EM_STEPS = 500

IMPUTATION_MATRIX_SCHEMA = pa.schema(
    {
        "draw": pa.int32(),
        "imputed": pa.list_(pa.string()),
        "recipe": pa.list_(pa.list_(pa.float64())),
    }
)

# Summed outer products of the stay vectors, keyed by missingness pattern (names of missing vitals).
CrossProducts = dict[tuple[str, ...], np.ndarray]


def vitals_multiple_imputation(
    spark: SparkSession, source: Source, draws: int = 5, seed: int = 0
) -> DataFrame:
    """Generate multiple complete sets of first-day mean vital signs for every ICU stay.

    Observed values are the same in every ``draw``; ``imputed`` lists the vitals that were sampled.
    Analyse each draw separately and pool the results using Rubin's rules. Hospital mortality is
    included as a predictor, as unbiased outcome analysis requires. The imputed values therefore
    leak that label and must not be used to evaluate a mortality model.
    """
    return impute_vital_signs(
        first_day_features(open_tables(spark, source)), draws, seed
    )


def impute_vital_signs(features: DataFrame, draws: int, seed: int) -> DataFrame:
    """Impute the missing vital signs in the output of ``first_day_features``."""
    vector = F.array(
        F.lit(1.0),
        (F.col("model_age") - TYPICAL_AGE) / 10,
        "male",
        "ventilated",
        died_in_hospital().cast("double"),
        *(
            F.zeroifnull(F.col(name) - sign.typical)
            for name, sign in VITAL_SIGNS.items()
        ),
    )
    missing_vitals = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in VITAL_SIGNS))
    )
    with_vectors = features.withColumns({"vector": vector, "imputed": missing_vitals})
    stays = materialize(
        with_vectors.select("stay_id", "subject_id", *VITAL_SIGNS, "vector", "imputed")
    )
    stays = stays.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))

    matrices = stays.sparkSession.createDataFrame(
        _build_imputation_matrices(_compute_cross_products(stays, seed))
    )
    noise = F.array(
        *(
            _seeded_normal(F.lit(seed), "draw", "stay_id", F.lit(name))
            for name in VITAL_SIGNS
        )
    )
    filled_cols = (
        F.coalesce(name, _imputed_value(name)).alias(name) for name in VITAL_SIGNS
    )
    return (
        stays.join(F.broadcast(matrices), ["draw", "imputed"])
        .withColumn("ingredients", F.concat("vector", noise))
        .select("stay_id", "draw", *filled_cols, "imputed")
    )


def _compute_cross_products(stays: DataFrame, seed: int) -> dict[int, CrossProducts]:
    """Compute each draw's cross-products with exponential patient weights (Bayesian bootstrap)."""
    upper_indices = np.triu_indices(N_VARIABLES)
    sums_sql = ", ".join(
        f"sum(weight * vector[{i}] * vector[{j}])" for i, j in zip(*upper_indices)
    )
    totals = (
        stays.withColumn(
            "weight", -F.log(_seeded_uniform(F.lit(seed), "draw", "subject_id"))
        )
        .groupBy("draw", "imputed")
        .agg(F.expr(f"array({sums_sql})"))
    )
    products_by_draw = defaultdict(dict)
    for draw, pattern, values in sorted(totals.collect()):
        matrix = np.zeros((N_VARIABLES, N_VARIABLES))
        matrix[upper_indices] = values
        products_by_draw[draw][tuple(pattern)] = matrix + np.triu(matrix, 1).T
    return products_by_draw


def _build_imputation_matrices(products_by_draw: dict[int, CrossProducts]) -> pa.Table:
    """Build a matrix per draw and pattern that maps a stay's vector and noise to its vitals."""
    rows = []
    for draw, products_by_pattern in products_by_draw.items():
        coefficients, covariance = _fit_em(products_by_pattern)
        for pattern in products_by_pattern:
            expectation, cholesky_factor = _conditional_distribution(
                pattern, coefficients, covariance
            )
            matrix = np.hstack([expectation[N_PREDICTORS:], cholesky_factor])
            rows.append({"draw": draw, "imputed": pattern, "recipe": matrix.tolist()})
    return pa.Table.from_pylist(rows, IMPUTATION_MATRIX_SCHEMA)


def _imputed_value(name: str) -> Column:
    sign = VITAL_SIGNS[name]
    weights = F.col("recipe")[list(VITAL_SIGNS).index(name)]
    terms = F.zip_with(weights, "ingredients", lambda weight, x: weight * x)
    value = F.aggregate(terms, F.lit(float(sign.typical)), lambda acc, term: acc + term)
    return F.round(clip(value, sign.lowest, sign.highest), 2)


def _fit_em(products_by_pattern: CrossProducts) -> tuple[np.ndarray, np.ndarray]:
    """Regress the vitals on the predictors by EM; return coefficients and residual covariance."""
    coefficients = np.zeros((len(VITAL_SIGNS), N_PREDICTORS))
    covariance = PRIOR_COVARIANCE
    x = slice(N_PREDICTORS)
    y = slice(N_PREDICTORS, N_VARIABLES)
    for _ in range(MAX_EM_STEPS):
        total = np.zeros((N_VARIABLES, N_VARIABLES))
        for pattern, products in products_by_pattern.items():
            expectation, cholesky_factor = _conditional_distribution(
                pattern, coefficients, covariance
            )
            total += expectation @ products @ expectation.T
            total[y, y] += products[0, 0] * cholesky_factor @ cholesky_factor.T
        previous_params = np.hstack([coefficients, covariance])
        coefficients = np.linalg.solve(
            total[x, x] + np.eye(N_PREDICTORS), total[x, y]
        ).T
        covariance = (total[y, y] - coefficients @ total[x, y] + PRIOR_COVARIANCE) / (
            total[0, 0] + 1
        )
        if np.allclose(
            previous_params, np.hstack([coefficients, covariance]), atol=1e-6
        ):
            break
    return coefficients, covariance


def _conditional_distribution(
    pattern: tuple, coefficients: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the distribution of the missing vitals given the observed values.

    Returns the matrix that fills a vector's missing entries with their conditional means, and the
    Cholesky factor of their conditional covariance.
    """
    missing = np.flatnonzero([name in pattern for name in VITAL_SIGNS])
    observed = np.flatnonzero([name not in pattern for name in VITAL_SIGNS])
    gain = np.linalg.solve(
        covariance[np.ix_(observed, observed)], covariance[np.ix_(observed, missing)]
    ).T

    expectation = np.eye(N_VARIABLES)
    expectation[N_PREDICTORS + missing, :N_PREDICTORS] = (
        coefficients[missing] - gain @ coefficients[observed]
    )
    expectation[np.ix_(N_PREDICTORS + missing, N_PREDICTORS + observed)] = gain
    cholesky_factor = np.zeros_like(covariance)
    conditional_cov = (
        covariance[np.ix_(missing, missing)]
        - gain @ covariance[np.ix_(observed, missing)]
    )
    cholesky_factor[np.ix_(missing, missing)] = np.linalg.cholesky(conditional_cov)
    return expectation, cholesky_factor


def _seeded_uniform(*key: ColumnOrName) -> Column:
    """Hash the key to a uniform value strictly between 0 and 1, so retries are deterministic."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 12) + 0.5) / float(2**52)


def _seeded_normal(*key: ColumnOrName) -> Column:
    """Generate a standard normal value from the key using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(_seeded_uniform(*key, F.lit(1))))
    return radius * F.cos(2 * math.pi * _seeded_uniform(*key, F.lit(2)))
