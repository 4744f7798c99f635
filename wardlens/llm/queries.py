"""Queries that run each operator over the full tables in a corpus directory.

The directory contains these Parquet tables: ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding). Queries that train a model hold out one fold of documents, assigned by the
CRC-32 of ``doc_id``, and flag it in ``held_out`` so the output can also be used for evaluation.
"""

import os
from collections.abc import Iterable
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.byte_pairs import encode, read_vocabulary
from wardlens.llm.decontamination import find_contamination
from wardlens.llm.language_model import fit_language_model, score_texts
from wardlens.llm.languages import fit_languages, identify_languages
from wardlens.llm.minhash import MinHash
from wardlens.llm.near_duplicates import group_near_duplicates
from wardlens.llm.quality import document_statistics, fit_quality, score_quality
from wardlens.llm.token_counts import count_tokens, read_piece_scores
from wardlens.llm.toxicity import fit_toxicity, score_toxicity
from wardlens.llm.url_filters import extract_alias_links, classify_urls, create_rules_df
from wardlens.llm.vector_search import nearest_neighbours
from wardlens.operators.frames import materialize

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL for the named query. It is not designed to scale."""
    return (files(__package__) / f"{query_name}.sql").read_text(encoding="utf-8")


def in_fold(fold: int, n_folds: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds == fold).alias("held_out")


def toxicity_scores(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return _with_prediction(score_toxicity(docs, model), held_out, threshold)


def quality_scores(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    statistics = materialize(
        document_statistics(read_table(spark, corpus_dir, "documents"))
    )
    held_out = in_fold(0, 5)
    model = fit_quality(
        statistics, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return _with_prediction(score_quality(statistics, model), held_out, threshold)


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's most likely language among the training folds' ``lang`` values."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under the neural model and a unigram baseline."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.total).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    overlaps = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(
    spark: SparkSession, corpus_dir: str, rules: Iterable[tuple[str, str]] = URL_RULES
) -> DataFrame:
    """Classify each page as allowed or blocked, using the URL rules and the pages' alias links."""
    pages = read_table(spark, corpus_dir, "pages")
    return classify_urls(
        pages, create_rules_df(spark, rules), extract_alias_links(pages)
    ).drop("url")


def embedding_neighbours(
    spark: SparkSession, corpus_dir: str, query_stride: int = 20
) -> DataFrame:
    """Find the 20 nearest other vectors for each ``vec_id`` divisible by ``query_stride``."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k=20
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 80% of their two-word shingles."""
    return group_near_duplicates(
        read_table(spark, corpus_dir, "documents"), MinHash(shingle_words=2)
    )


def byte_pair_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    docs = read_table(spark, corpus_dir, "documents")
    return encode(docs, vocabulary, digests=True).drop("token_ids")


def unigram_token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word count and unigram token count."""
    piece_scores = read_piece_scores(resolve_tokenizer_path(PIECES_FILE, tokenizer_dir))
    return count_tokens(read_table(spark, corpus_dir, "documents"), piece_scores)


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted)
