"""Topic modelling of overlapping multimorbidity patterns with latent Dirichlet allocation (LDA)."""

import math

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import diagnosis_key
from wardlens.operators.frames import materialize
from wardlens.plans.records import join_diagnoses_to_dictionary
from wardlens.sources import Source, open_tables

TOPIC_SCHEMA = "hadm_id long, topic int, weight double, leading_diagnoses array<string>"
N_TOP_DIAGNOSES = 5
ADMISSIONS_PER_PARTITION = 1_000


def diagnosis_topics(
    spark: SparkSession,
    source: Source,
    topics: int = 10,
    iterations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Fit an LDA model on diagnoses and return each admission's topic distribution.

    There is one row per admission and ``topic``. An admission's ``weight`` values sum to 1, and
    ``leading_diagnoses`` lists the topic's top diagnoses. Regardless of input size, every iteration
    resamples the whole table, so each admission is sampled about ``iterations`` times.
    """
    admissions = materialize(
        join_diagnoses_to_dictionary(open_tables(spark, source))
        .groupBy("hadm_id")
        .agg(F.collect_set(diagnosis_key()).alias("diagnoses"))
    )
    num_rows = admissions.count()
    if not num_rows:
        return spark.createDataFrame([], TOPIC_SCHEMA)

    vocabulary = _build_vocabulary(admissions)
    features = _vectorise_admissions(admissions, num_rows, vocabulary)
    lda = LDA(k=topics, maxIter=iterations, subsamplingRate=1.0, learningOffset=1.0)
    model = lda.setSeed(seed).fit(features)

    distribution = F.posexplode(vector_to_array("topicDistribution")).alias(
        "at", "weight"
    )
    top_diagnoses = _top_diagnoses(model, vocabulary)[F.col("at")].alias(
        "leading_diagnoses"
    )
    weights = model.transform(features).select("hadm_id", distribution)
    return weights.select(
        "hadm_id", (F.col("at") + 1).alias("topic"), "weight", top_diagnoses
    )


def _build_vocabulary(admissions: DataFrame) -> list[str]:
    """Collect the distinct diagnoses. The dictionary bounds the vocabulary and model size."""
    rows = admissions.select(F.explode("diagnoses")).distinct().collect()
    return sorted(name for (name,) in rows)


def _vectorise_admissions(
    admissions: DataFrame, num_rows: int, vocabulary: list[str]
) -> DataFrame:
    """Build count vectors, partitioned and sorted by id because sampling depends on row order."""
    max_partitions = int(
        admissions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(math.ceil(num_rows / ADMISSIONS_PER_PARTITION), max_partitions)
    sorted_df = admissions.repartition(num_partitions, "hadm_id").sortWithinPartitions(
        "hadm_id"
    )
    vectoriser = CountVectorizerModel.from_vocabulary(
        vocabulary, "diagnoses", "features"
    )
    return materialize(vectoriser.transform(sorted_df).drop("diagnoses"))


def _top_diagnoses(model: LDAModel, vocabulary: list[str]) -> Column:
    """Return an array literal of each topic's most probable diagnoses."""
    ranked = np.argsort(-model.topicsMatrix().toArray(), axis=0, kind="stable")[
        :N_TOP_DIAGNOSES
    ]
    return F.lit([[vocabulary[index] for index in topic] for topic in ranked.T])
