"""Diagnosis networks: co-occurrence, temporal sequences and clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import diagnosis_key
from wardlens.functions.times import DAY, MICROSECOND, epoch, count_full_periods
from wardlens.operators.components import label_components
from wardlens.operators.cooccurrence import count_ordered_pairs, count_cooccurrences
from wardlens.operators.frames import materialize
from wardlens.operators.joins import broadcast_if_small
from wardlens.plans.records import DIAGNOSIS_KEYS, join_diagnoses_to_dictionary
from wardlens.sources import ClinicalTables, Source, open_tables


def diagnosis_cooccurrence(
    spark: SparkSession, source: Source, min_cooccurrences: int = 3
) -> DataFrame:
    """Return pairs of diagnoses that co-occur in the same admissions, with their lift."""
    tables = open_tables(spark, source)
    dictionary = tables["d_icd_diagnoses"].withColumn("diagnosis", diagnosis_key())
    admissions = materialize(
        join_diagnoses_to_dictionary(tables, dictionary)
        .groupBy("hadm_id")
        .agg(F.sort_array(F.collect_set("diagnosis")).alias("diagnoses"))
    )
    pairs = count_cooccurrences(admissions, "hadm_id", "diagnoses", min_cooccurrences)
    pairs = pairs.toDF("diagnosis_a", "diagnosis_b", "together")
    counts = (
        admissions.select(F.explode("diagnoses").alias("name")).groupBy("name").count()
    )
    count_product = F.col("count_a").cast("double") * F.col("count_b")
    return (
        pairs.join(counts.toDF("diagnosis_a", "count_a"), "diagnosis_a")
        .join(counts.toDF("diagnosis_b", "count_b"), "diagnosis_b")
        .select(*pairs.columns, "count_a", "count_b")
        .withColumn(
            "lift", F.col("together") * float(admissions.count()) / count_product
        )
    )


def diagnosis_sequences(
    spark: SparkSession, source: Source, min_patients: int = 3
) -> DataFrame:
    """Count patients per diagnosis pair, in order of first occurrence, with the mean gap in days.

    ``reverse_patients`` counts patients with the opposite order, to help assess directionality.
    """
    tables = open_tables(spark, source)
    admission_diagnoses, diagnoses = _index_diagnoses(tables)
    onsets = (
        _filter_frequent_diagnoses(admission_diagnoses, diagnoses, min_patients)
        .join(tables["admissions"], "hadm_id")
        .groupBy("subject_id", "diagnosis_no")
        .agg(
            count_full_periods(epoch(), F.min("admittime"), MICROSECOND).alias("onset")
        )
    )
    ordered_pairs = count_ordered_pairs(
        onsets, "subject_id", "diagnosis_no", "onset", min_patients
    )
    return _with_pair_details(ordered_pairs, diagnoses).select(
        F.col("one.diagnosis").alias("diagnosis_from"),
        F.col("other.diagnosis").alias("diagnosis_to"),
        F.col("groups").alias("patients"),
        (F.col("distance") / F.col("groups") / (DAY / MICROSECOND)).alias("mean_days"),
        F.col("reverse_groups").alias("reverse_patients"),
    )


def comorbidity_clusters(
    spark: SparkSession,
    source: Source,
    min_cooccurrences: int = 3,
    min_jaccard: float = 0.1,
) -> DataFrame:
    """Cluster diagnoses by connected component of the co-occurrence graph.

    Two diagnoses share an edge if they co-occur in at least ``min_cooccurrences`` admissions, with
    a Jaccard similarity of at least ``min_jaccard``. A cluster is named after its first diagnosis.
    """
    admission_diagnoses, diagnoses = _index_diagnoses(open_tables(spark, source))
    union_size = (
        F.col("one.admission_count")
        + F.col("other.admission_count")
        - F.col("together")
    )
    edges = materialize(
        _count_diagnosis_pairs(admission_diagnoses, diagnoses, min_cooccurrences)
        .filter(F.col("together") / union_size >= min_jaccard)
        .select("earlier", "later")
    )
    degrees = (
        edges.select(F.explode(F.array("earlier", "later")).alias("diagnosis_no"))
        .groupBy("diagnosis_no")
        .agg(F.count("*").alias("links"))
    )
    components = label_components(diagnoses, edges, "diagnosis_no")
    cluster_names = diagnoses.selectExpr(
        "diagnosis_no AS component", "diagnosis AS cluster_name"
    )
    return (
        components.join(cluster_names, "component")
        .join(degrees, "diagnosis_no", "left")
        .select(
            "diagnosis",
            "admission_count",
            F.zeroifnull("links").alias("links"),
            "cluster_name",
            F.col("component_size").alias("cluster_size"),
        )
    )


def build_indexed_dictionary(tables: ClinicalTables) -> DataFrame:
    """Return the dictionary with a ``diagnosis`` name and a numeric ID increasing in name order."""
    dictionary = tables["d_icd_diagnoses"].select(
        *DIAGNOSIS_KEYS, diagnosis_key().alias("diagnosis")
    )
    return materialize(
        dictionary.orderBy("diagnosis").withColumn(
            "diagnosis_no", F.monotonically_increasing_id()
        )
    )


def _index_diagnoses(tables: ClinicalTables) -> tuple[DataFrame, DataFrame]:
    """Return each admission's distinct diagnosis IDs, and each ID's name and admission count."""
    dictionary = build_indexed_dictionary(tables)
    admission_diagnoses = materialize(
        join_diagnoses_to_dictionary(tables, dictionary)
        .select("hadm_id", "diagnosis_no")
        .distinct()
    )
    counts = admission_diagnoses.groupBy("diagnosis_no").agg(
        F.count("*").alias("admission_count")
    )
    diagnoses = counts.join(broadcast_if_small(dictionary), "diagnosis_no").drop(
        *DIAGNOSIS_KEYS
    )
    return admission_diagnoses, materialize(diagnoses)


def _filter_frequent_diagnoses(
    admission_diagnoses: DataFrame, diagnoses: DataFrame, min_count: int
) -> DataFrame:
    """Prune diagnoses that are individually too rare to appear in any reported pair."""
    frequent_ids = diagnoses.filter(F.col("admission_count") >= min_count).select(
        "diagnosis_no"
    )
    return admission_diagnoses.join(
        broadcast_if_small(frequent_ids), "diagnosis_no", "left_semi"
    )


def _count_diagnosis_pairs(
    admission_diagnoses: DataFrame, diagnoses: DataFrame, min_cooccurrences: int
) -> DataFrame:
    frequent = _filter_frequent_diagnoses(
        admission_diagnoses, diagnoses, min_cooccurrences
    )
    pairs = count_ordered_pairs(
        frequent, "hadm_id", "diagnosis_no", "diagnosis_no", min_cooccurrences
    )
    return _with_pair_details(pairs.withColumnRenamed("groups", "together"), diagnoses)


def _with_pair_details(pairs: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add the earlier diagnosis's name and count as ``one``, and the later's as ``other``."""
    details = diagnoses.select("diagnosis_no", F.struct("diagnosis", "admission_count"))
    for id_col, struct_col in {"earlier": "one", "later": "other"}.items():
        pairs = pairs.join(broadcast_if_small(details.toDF(id_col, struct_col)), id_col)
    return pairs
