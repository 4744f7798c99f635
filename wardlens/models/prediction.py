"""Predict hospital mortality and length of stay from the first ICU day.

A fifth of the patients, with all their stays, are held out from training. Each job saves its Spark
ML model as ``model`` and its held-out metrics as ``quality.json`` in a ``version-N`` output folder,
where N increments with each run. The metrics are written last, so a version without them indicates
an interrupted run.
"""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import VITAL_SIGNS
from wardlens.functions.columns import clip, is_finite
from wardlens.models.features import first_day_features
from wardlens.operators.frames import materialize
from wardlens.operators.quantiles import exact_quantiles
from wardlens.sinks.folders import Folder, Location
from wardlens.sources import Source, open_tables

logger = logging.getLogger(__name__)

HELD_OUT_DIVISOR = 5
REGULARISATION = 0.02

# Distributed floating-point sums vary slightly between runs; round scores to remove that noise.
DECIMALS = 6

# Upper limit on the predicted length of stay, as the natural log of days (about three years).
MAX_LOG_DAYS = 7.0

# Fallback labels used when every stay is held out: 10% mortality and a three-day stay.
PRIOR_DEATHS = (1, 0, 0, 0, 0, 0, 0, 0, 0, 0)
PRIOR_LOG_DAYS = (math.log(3),)

NUMERIC_INPUTS = [
    "model_age",
    "male",
    "ventilated",
    *VITAL_SIGNS,
    *(f"{sign}_missing" for sign in VITAL_SIGNS),
]


def mortality_risk_model(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Fit and save a logistic model of hospital mortality, and score stays with a known outcome."""
    stays = build_model_inputs(spark, source).withColumnRenamed(
        "hospital_expire_flag", "died"
    )
    stays = _prepare_training_data(stays.filter(F.col("died").isin(0, 1)), "died")
    output_cols = ["stay_id", "held_out", "died", "risk"]
    if stays.isEmpty():
        return stays.withColumn("risk", F.lit(None).cast("double")).select(output_cols)

    folder = _next_version_folder(Folder.for_output(spark, output, "mortality-risk"))
    estimator = LogisticRegression(labelCol="died", regParam=REGULARISATION)
    predictions = predict_risk(
        stays, _fit_and_save(stays, estimator, PRIOR_DEATHS, folder)
    ).select(output_cols)
    _report_metrics(folder, _evaluate_risk_model(predictions))
    return predictions


def length_of_stay_model(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Fit and save a length-of-stay model, and score every stay lasting at least one day.

    The target is log-transformed, so the regression estimates the median of a long-tailed
    distribution and is less sensitive to very long stays.
    """
    stays = build_model_inputs(spark, source).filter(
        is_finite("los") & (F.col("los") >= 1)
    )
    stays = _prepare_training_data(
        stays.withColumn("log_los", F.log("los")), "los", "log_los"
    )
    output_cols = ["stay_id", "held_out", "los", "predicted_los"]
    if stays.isEmpty():
        return stays.withColumn("predicted_los", F.lit(None).cast("double")).select(
            output_cols
        )

    folder = _next_version_folder(Folder.for_output(spark, output, "length-of-stay"))
    estimator = LinearRegression(labelCol="log_los", regParam=REGULARISATION)
    model_path = _fit_and_save(stays, estimator, PRIOR_LOG_DAYS, folder)
    predictions = predict_length_of_stay(stays, model_path).select(output_cols)
    _report_metrics(folder, _evaluate_los_model(predictions))
    return predictions


def build_model_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Build features for stays with a non-null ``intime``, flagging and filling missing vitals."""
    stays = first_day_features(open_tables(spark, source)).dropna(subset="intime")
    missing_flags = {
        f"{name}_missing": F.col(name).isNull().cast("double") for name in VITAL_SIGNS
    }
    return stays.withColumns(missing_flags).fillna(
        {name: sign.typical for name, sign in VITAL_SIGNS.items()}
    )


def predict_risk(inputs: DataFrame, model_path: Location) -> DataFrame:
    """Score the output of ``build_model_inputs`` with a saved mortality model.

    Adds a ``risk`` column that is strictly between 0 and 1.
    """
    risk = F.round(vector_to_array("probability")[1], DECIMALS)
    epsilon = 10.0**-DECIMALS
    predictions = PipelineModel.load(str(model_path)).transform(inputs)
    return predictions.select(
        *inputs.columns, clip(risk, epsilon, 1 - epsilon).alias("risk")
    )


def predict_length_of_stay(inputs: DataFrame, model_path: Location) -> DataFrame:
    """Score the output of ``build_model_inputs`` with a saved length-of-stay model.

    Adds a ``predicted_los`` column with a minimum of one day.
    """
    days = F.round(F.exp(clip("prediction", 0.0, MAX_LOG_DAYS)), DECIMALS)
    predictions = PipelineModel.load(str(model_path)).transform(inputs)
    return predictions.select(*inputs.columns, days.alias("predicted_los"))


def _prepare_training_data(stays: DataFrame, *target_cols: str) -> DataFrame:
    """Select only the allowed features and the targets, and flag held-out patients."""
    held_out = (F.col("subject_id") % HELD_OUT_DIVISOR == 0).alias("held_out")
    return materialize(
        stays.select("stay_id", held_out, *target_cols, "unit", *NUMERIC_INPUTS)
    )


def _next_version_folder(folder: Folder) -> Folder:
    versions = (folder.child(f"version-{number}") for number in count(1))
    return next(version for version in versions if not version.exists())


def _fit_and_save(
    stays: DataFrame, estimator: Estimator, fallback_labels: Sequence, folder: Folder
) -> str:
    train_df = stays.filter("NOT held_out")
    if train_df.isEmpty():
        # Constant features leave only the intercept to fit, so the model predicts a constant.
        train_df = stays.limit(1).withColumn(
            estimator.getLabelCol(), F.explode(F.lit(list(fallback_labels)))
        )
    stages = [
        StringIndexer(inputCol="unit", outputCol="unit_no", handleInvalid="keep"),
        OneHotEncoder(inputCol="unit_no", outputCol="unit_flags"),
        VectorAssembler(
            inputCols=[*NUMERIC_INPUTS, "unit_flags"], outputCol="features"
        ),
        estimator,
    ]
    model_path = folder.child("model").uri
    Pipeline(stages=stages).fit(train_df).save(model_path)
    return model_path


def _evaluate_risk_model(predictions: DataFrame) -> dict:
    base_rate = predictions.filter("NOT held_out").agg(F.avg("died")).first()[0]
    test_df = predictions.filter("held_out")
    died = F.col("died")
    metrics = test_df.agg(
        F.count("*").alias("stays"),
        F.count_if(died == 1).alias("deaths"),
        F.avg((F.col("risk") - died) ** 2).alias("squared_error"),
        F.avg((died - base_rate) ** 2).alias("squared_error_of_base_rate"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="died")
    auc = evaluator.evaluate(test_df) if 0 < metrics.deaths < metrics.stays else None
    return {**metrics.asDict(), "area_under_roc": auc}


def _evaluate_los_model(predictions: DataFrame) -> dict:
    train_df = predictions.filter("NOT held_out")
    los = F.col("los")
    _, median = exact_quantiles(
        train_df, ["held_out"], "los", {"median": 0.5}
    ).first() or (0, None)
    metrics = predictions.filter("held_out").agg(
        F.count("*").alias("stays"),
        F.avg(F.abs(F.col("predicted_los") - los)).alias("absolute_error"),
        F.avg(F.abs(los - median)).alias("absolute_error_of_median"),
    )
    return metrics.first().asDict()


def _report_metrics(folder: Folder, metrics: Mapping) -> None:
    folder.create_text("quality.json", json.dumps(metrics, indent=2))
    logger.info("held-out quality of the model in %s: %s", folder.uri, metrics)
