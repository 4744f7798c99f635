"""Scoring texts by their probability under a language model learned from the corpus.

Tokens are words (runs without ASCII white space, with A-Z lower-cased) and one end per text. The
vocabulary is open and its exact counts stay on the cluster. The neural model sees a fixed number of
*units*: each of the commonest words is one, and every other word falls in a class by its first
letters. A word's probability is that of its unit in context times its add-one share of the unit,
with one count per class set aside for unseen words, so probabilities sum to one.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import reduce_partitions
from wardlens.llm.log_bilinear import Scorer, initial_state, train
from wardlens.llm.texts import (
    TokenisedTexts,
    sanitise_text,
    split_batches,
    split_words,
    sum_segments,
)
from wardlens.operators.frames import materialize
from wardlens.operators.joins import skew_aware_join

END_TOKEN = ""
CLASS_LETTERS = 3
MAX_COMMON_TOKENS = 400_000
MAX_COMMON_TOKEN_BYTES = 40
COUNTING_BYTES = 12 << 20


@dataclass(frozen=True)
class ModelVocabulary:
    """The ``tokens`` that are units, the end first. ``masses`` covers them and then the classes."""

    tokens: pa.Array
    masses: np.ndarray

    @property
    def unigram(self) -> np.ndarray:
        return self.masses / self.masses.sum()

    def of(self, tokens: pa.Array) -> np.ndarray:
        own = _lookup_token_indices(tokens, self.tokens)
        classes = _assign_token_classes(tokens, len(self.masses) - len(self.tokens))
        return np.where(own >= 0, own, len(self.tokens) + classes)


@dataclass(frozen=True)
class LanguageModel:
    """The counts of all training tokens, the ``common`` part of them, and the neural model."""

    counts: DataFrame
    total: int
    distinct: int
    common: pa.Table
    units: ModelVocabulary
    scorer: Scorer


def fit_language_model(
    docs: DataFrame,
    n_words: int = 1_024,
    n_classes: int = 512,
    dimension: int = 16,
    merges: int = 3,
    seed: int = 0,
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> LanguageModel:
    """Count and train on every token of every row. Without rows, all units are equally likely.

    The documents are dealt into ``merges`` shares. For each share in turn, every partition trains
    from the current parameters, and the results are averaged by their numbers of tokens. The
    parameters thus depend on the partitioning, though not on retries.
    """
    partial_counts = docs.select(sanitise_text()).mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    tokens, occurrences = _build_count_histogram(counts, n_classes)
    common = _select_common_tokens(counts, tokens.sum(axis=1), max_common_tokens)
    units = _build_vocabulary(common, n_words, (tokens + occurrences).sum(axis=0))

    state = initial_state(len(units.masses), dimension, seed)
    for share in range(merges):
        texts = docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(merges)) == share
        ).select(sanitise_text())
        state = _train_and_merge(texts, units, state, [seed, share])
    scorer = Scorer(state[0], units.unigram)
    return LanguageModel(
        counts, int(occurrences.sum()), int(tokens.sum()), common, units, scorer
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` that of the
    add-one unigram model, for comparison. A null or empty text is just an end. Common tokens are
    looked up in the task; only the rest are joined to the counts, with hot ones salted.
    """
    common = model.common
    units = model.units
    scorer = model.scorer

    def score_partition(batches):
        for part in split_batches(batches):
            yield _score_batch(part, common, units, scorer)

    partial = docs.select(F.col("doc_id").cast("long"), sanitise_text()).mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, n_known long, log_counts double, log_units double,"
        " rare array<string>",
    )
    partial = materialize(partial.withColumn("row", F.monotonically_increasing_id()))
    rare = partial.select("row", F.explode("rare").alias("token"))
    looked_up = skew_aware_join(rare, model.counts, "token").groupBy("row")
    rare_sums = looked_up.agg(F.count("*"), F.sum(F.log10(F.col("count") + 1)))
    joined = partial.drop("rare").join(
        rare_sums.toDF("row", "n_rare", "log_rare"), "row", "left"
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    log_mass = math.log10(model.total + model.distinct + 1)
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_mass).alias("base_score"),
        (log_counts + F.col("log_units")).alias("score"),
    )


def _tokenise(texts: pa.Array) -> TokenisedTexts:
    words = split_words(texts)
    return TokenisedTexts(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.bounds[1:], len(words.distinct)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _lookup_token_indices(tokens: pa.Array, listed: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, listed).fill_null(-1).to_numpy()


def _assign_token_classes(tokens: pa.Array, n_classes: int) -> np.ndarray:
    """The class of each token. ``_census`` states the same rule as a column."""
    starts = pc.utf8_slice_codeunits(tokens, 0, CLASS_LETTERS).dictionary_encode()
    classes = [
        zlib.crc32(start.encode()) % n_classes
        for start in starts.dictionary.to_pylist()
    ]
    return np.array(classes, np.int64)[starts.indices.to_numpy()]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in split_batches(batches, COUNTING_BYTES):
        tokens = _tokenise(part["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _build_count_histogram(counts: DataFrame, n_classes: int) -> np.ndarray:
    """Numbers of tokens and of their occurrences, by the count's power of two and by class."""
    start = F.substring("token", 1, CLASS_LETTERS).cast("binary")
    cells = counts.groupBy(F.length(F.bin("count")) - 1, F.crc32(start) % n_classes)
    census = np.zeros((2, 63, n_classes), np.int64)
    for power, word_class, *numbers in cells.agg(
        F.count("*"), F.sum("count")
    ).collect():
        census[:, power, word_class] = numbers
    return census


def _select_common_tokens(
    counts: DataFrame, tokens_by_power: np.ndarray, most: int
) -> pa.Table:
    """The end and at most ``most`` short words, commonest first, found by a filter alone."""
    least_count = 1 << int((np.cumsum(tokens_by_power[::-1]) > most).sum())
    is_short = F.octet_length("token") <= MAX_COMMON_TOKEN_BYTES
    is_common = is_short & (F.col("count") >= least_count) | (
        F.col("token") == END_TOKEN
    )
    common = counts.filter(is_common).toArrow()
    return common.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()


def _build_vocabulary(
    common: pa.Table, n_words: int, class_masses: np.ndarray
) -> ModelVocabulary:
    """Take the end and the commonest words out of their classes."""
    is_end = pc.equal(common["token"], END_TOKEN)
    own = pa.concat_tables(
        [common.filter(is_end), common.filter(pc.invert(is_end))[:n_words]]
    )
    if not len(own):
        return ModelVocabulary(
            pa.array([END_TOKEN]), np.ones(1 + len(class_masses), np.int64)
        )
    tokens = own["token"].combine_chunks()
    masses = own["count"].to_numpy() + 1
    rest = class_masses + 1
    np.subtract.at(rest, _assign_token_classes(tokens, len(rest)), masses)
    return ModelVocabulary(tokens, np.concatenate([masses, rest]))


def _train_and_merge(
    texts: DataFrame, units: ModelVocabulary, state: np.ndarray, seed: list
) -> np.ndarray:
    def train_partition(batches, weighted):
        own = state.copy()
        random = np.random.default_rng(seed)
        for part in split_batches(batches):
            tokens = _tokenise(part["text"])
            train(own, units.unigram, units.of(tokens.distinct)[tokens.codes], random)
            weighted[0] += len(tokens.codes)
        weighted[1:] = weighted[0] * own.ravel()

    total = reduce_partitions(texts, train_partition, (1 + state.size,))
    return (
        (total[1:] / total[0]).astype(state.dtype).reshape(state.shape)
        if total[0]
        else state
    )


def _score_batch(
    part: pa.RecordBatch, common: pa.Table, units: ModelVocabulary, scorer: Scorer
) -> pa.RecordBatch:
    """Per text, the sums over its common tokens and its units, and the list of its other tokens."""
    distinct, codes, bounds = _tokenise(part["text"])
    counts = np.append(common["count"].to_numpy(), 0)[
        _lookup_token_indices(distinct, common["token"])
    ]
    sequence = units.of(distinct)[codes]
    is_rare = (counts == 0)[codes]
    log_units = (
        scorer.log_probabilities(sequence) / np.log(10)
        - np.log10(units.masses)[sequence]
    )
    n_rare = sum_segments(is_rare, bounds)
    rare_bounds = pa.array(np.concatenate([[0], np.cumsum(n_rare)]), pa.int32())
    return pa.record_batch(
        {
            "doc_id": part["doc_id"],
            "n_tokens": np.diff(bounds),
            "n_known": np.diff(bounds) - n_rare,
            "log_counts": sum_segments(np.log10(counts + 1)[codes], bounds, np.float64),
            "log_units": sum_segments(log_units, bounds, np.float64),
            "rare": pa.ListArray.from_arrays(
                rare_bounds, distinct.take(codes[is_rare])
            ),
        }
    )
