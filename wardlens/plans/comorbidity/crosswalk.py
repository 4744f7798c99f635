"""Harmonise ICD-9 and ICD-10 diagnoses to ICD-10 using title similarity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.operators.frames import materialize
from wardlens.operators.joins import broadcast_if_small
from wardlens.plans.records import DIAGNOSIS_KEYS
from wardlens.sinks.folders import Folder, Location
from wardlens.sinks.stored_table import publish
from wardlens.sources import Source, open_tables


def diagnosis_code_harmonisation(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Map each admission's distinct diagnoses to ICD-10, so a study can span both ICD versions.

    An ICD-9 code is ``mapped`` to the ICD-10 code whose title has the highest Jaccard similarity, at
    least ``min_similarity``. It is ``ambiguous`` if several tie and ``unmapped`` if none qualifies.
    ICD-10 codes are ``kept``, and codes missing from the dictionary are ``unlisted``. Similar titles
    may differ in meaning: review the ``crosswalk`` table, written alongside ``diagnoses``.
    """
    tables = open_tables(spark, source)
    dictionary = tables["d_icd_diagnoses"]
    folder = Folder.for_output(spark, output, "harmonised")
    crosswalk = publish(
        build_title_crosswalk(dictionary, min_similarity), folder.child("crosswalk")
    )
    icd9_keys = [F.col("code_9").alias("icd_code"), F.lit(9).alias("icd_version")]
    candidates = crosswalk.groupBy(icd9_keys).agg(
        F.count("code_10").alias("candidates"),
        F.min("code_10").alias("candidate"),
        F.max("similarity").alias("similarity"),
    )
    code_mapping = dictionary.join(candidates, DIAGNOSIS_KEYS, "left").selectExpr(
        *DIAGNOSIS_KEYS,
        """CASE WHEN icd_version = 10 THEN 'kept' WHEN candidates = 1 THEN 'mapped'
                WHEN candidates > 1 THEN 'ambiguous' ELSE 'unmapped' END AS status""",
        "CASE status WHEN 'kept' THEN icd_code WHEN 'mapped' THEN candidate END AS code_10",
        "similarity",
    )
    admission_diagnoses = (
        tables["diagnoses_icd"].select("hadm_id", *DIAGNOSIS_KEYS).distinct()
    )
    harmonised = admission_diagnoses.join(
        broadcast_if_small(code_mapping), DIAGNOSIS_KEYS, "left"
    ).select(*admission_diagnoses.columns, "status", "code_10", "similarity")
    return publish(harmonised.fillna({"status": "unlisted"}), folder.child("diagnoses"))


def build_title_crosswalk(dictionary: DataFrame, min_similarity: float) -> DataFrame:
    """Return each ICD-9 entry with its best ICD-10 matches, including ties, or nulls if none."""
    tokens = F.regexp_extract_all(F.lower("long_title"), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    tokenized = dictionary.withColumn("words", F.sort_array(F.array_distinct(tokens)))
    prefix_tokens = materialize(_get_prefix_tokens(tokenized, min_similarity))

    def select_version(df: DataFrame, version: int, **columns: str) -> DataFrame:
        renamed = (F.col(name).alias(alias) for alias, name in columns.items())
        return df.filter(F.col("icd_version") == version).select(*renamed)

    rank_window = Window.partitionBy("words_9").orderBy(F.desc("similarity"))
    best_matches = (
        select_version(prefix_tokens, 9, word="word", words_9="words")
        .join(select_version(prefix_tokens, 10, word="word", words_10="words"), "word")
        .select(
            "words_9", "words_10", _jaccard("words_9", "words_10").alias("similarity")
        )
        .filter(F.col("similarity") >= min_similarity)
        .withColumn("place", F.rank().over(rank_window))
        .filter("place = 1")
        .distinct()
    )
    icd9 = select_version(
        tokenized, 9, code_9="icd_code", title_9="long_title", words_9="words"
    )
    icd10 = select_version(
        tokenized, 10, code_10="icd_code", title_10="long_title", words_10="words"
    )
    return icd9.join(best_matches.join(icd10, "words_10"), "words_9", "left").select(
        "code_9", "title_9", "code_10", "title_10", "similarity"
    )


def _get_prefix_tokens(tokenized: DataFrame, min_similarity: float) -> DataFrame:
    """Return the rarest tokens of each distinct token set, for prefix filtering.

    The prefix holds one more token than a similar set could be missing. Two similar sets must
    share a prefix token, so common tokens outside the prefix need not generate candidate pairs.
    """
    keys = ["icd_version", "words"]
    tokens = tokenized.select(keys).distinct().withColumn("word", F.explode("words"))
    max_missing = F.size("words") - F.ceil(
        F.size("words") * min_similarity - 1e-9
    ).cast("int")
    return (
        tokens.join(tokens.groupBy("word").count(), "word")
        .groupBy(keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "by_rarity"
            )
        )
        .select(
            *keys, F.explode(F.slice("by_rarity", 1, max_missing + 1)).alias("word")
        )
    )


def _jaccard(left_col: str, right_col: str) -> Column:
    return F.size(F.array_intersect(left_col, right_col)) / F.size(
        F.array_union(left_col, right_col)
    )
