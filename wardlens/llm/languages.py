"""Language identification using bit-sliced Bloom filters.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are packed together, one bit per language in each slot, so that a few lookups return
a bitmask of all languages containing an n-gram. A text is assigned to the language with the most
hits, after correcting for each filter's false positive rate.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm import texts as text_tools
from wardlens.llm.texts import (
    CharacterMap,
    sanitise_text,
    mix_hashes,
    split_batches,
    sum_segments,
    iter_text_windows,
)

UNDETERMINED = "und"
NGRAM_ORDERS = (3, 5)
N_PROBES = 2
SLOTS_PER_NGRAM = 10
MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class LanguageBloomFilters:
    """One Bloom filter per language, ordered by descending document count.

    Bit ``i % 8`` of ``slots[i // 8]`` holds the filter for ``languages[i]``.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the corrected hit rate per language and text, and the n-gram count per text."""
        hits = np.zeros((len(self.languages), len(texts)))
        ngram_counts = np.zeros(len(texts))
        for window, hashes, valid in _hash_letter_ngrams(texts):
            rows = slice(window.first, window.first + len(window.bounds) - 1)
            ngram_counts[rows] += sum_segments(valid, window.bounds, np.int32)
            masks = valid * np.uint8(0xFF)
            for slot in _probe_slots(hashes, self.slots.shape[1]):
                masks = masks & self.slots.take(slot, axis=1)
            for language_id in range(len(self.languages)):
                is_hit = masks[language_id // 8] >> (language_id % 8) & 1
                hits[language_id, rows] += sum_segments(is_hit, window.bounds, np.int32)
        fp_rates = self.false_positive_rates[:, None]
        return (
            np.clip(
                (hits / np.maximum(ngram_counts, 1) - fp_rates) / (1 - fp_rates), 0, 1
            ),
            ngram_counts,
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        scores, ngram_counts = self.coverage(texts)
        # Append an "undetermined" row, selected only if there are no letters or no languages.
        scores = np.vstack([scores, np.zeros(len(texts))])
        best_ids = np.where(
            ngram_counts > 0, scores.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_ids)
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=0)], ["lang_pred", "score"]
        )


def fit_languages(
    docs: DataFrame,
    label_col: str = "lang",
    docs_per_language: int = 2_000,
    min_frequency: float = 2e-6,
    max_frequency_ratio: float = 4.0,
) -> LanguageBloomFilters:
    """Fit filters on a hash-based sample of about ``docs_per_language`` rows per non-null label.

    An n-gram is characteristic of a language if its relative frequency is at least
    ``min_frequency``, and it is at most ``max_frequency_ratio`` times as frequent in any other
    language. The first rule caps a filter at ``1 / min_frequency`` entries. The second excludes
    n-grams introduced by quotations and boilerplate.
    """
    labelled = docs.select(
        "doc_id", "text", F.col(label_col).cast("string").alias("label")
    )
    label_counts = (
        labelled.dropna(subset="label").groupBy("label").count().take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"column {label_col} has too many different values to be languages"
        )
    label_counts.sort(key=lambda row: (-row["count"], row["label"]))
    languages = tuple(row["label"] for row in label_counts)
    if not languages:
        return _build_bloom_filters(
            languages, np.empty(0, np.int64), np.empty(0, np.uint64)
        )

    language_id = (F.array_position(F.lit(list(languages)), F.col("label")) - 1).cast(
        "int"
    )
    doc_count = F.get(F.lit([row["count"] for row in label_counts]), language_id)
    sample = labelled.filter(
        F.pmod(F.xxhash64("doc_id"), doc_count) < docs_per_language
    )
    counts = (
        sample.select(language_id.alias("language"), sanitise_text())
        .mapInArrow(_count_ngrams, "language long, ngram long, count long")
        .groupBy("language", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    frequency = F.col("count") / F.col("total")
    selected_ngrams = (
        counts.join(F.broadcast(totals), "language")
        .filter(frequency >= min_frequency)
        .withColumn("greatest", F.max(frequency).over(Window.partitionBy("ngram")))
        .filter(frequency * max_frequency_ratio >= F.col("greatest"))
        .select("language", "ngram")
        .toArrow()
    )
    ngrams = selected_ngrams["ngram"].to_numpy().view(np.uint64)
    return _build_bloom_filters(
        languages, selected_ngrams["language"].to_numpy(), ngrams
    )


def predict_language(
    filters: LanguageBloomFilters, text: Column | str = "text"
) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, the text's n-gram hit rate for that language.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if no
    languages were fitted. Ties are broken by highest document count, then by language name.
    """
    identify_udf = F.arrow_udf(
        lambda texts: filters.identify(texts), "lang_pred string, score double"
    )
    return identify_udf(sanitise_text(text))


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, without a shuffle."""
    return docs.select("doc_id", predict_language(filters).alias("found")).select(
        "doc_id", "found.*"
    )


def keep_languages(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    languages: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    By default, all fitted languages are allowed.
    """
    allowed_languages = set(filters.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = predict_language(filters)
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _hash_letter_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[text_tools.TextWindow, np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and a validity mask for each window and order.

    An n-gram is valid if it lies within a single word and its two boundary characters.
    """
    mask_non_letters = CharacterMap(
        lambda character: ord(character) if character.isalpha() else 0
    )
    for window in iter_text_windows(texts, max(NGRAM_ORDERS)):
        window = window._replace(codes=mask_non_letters(window.codes))
        is_letter = window.codes > 0
        for order, hashes in window.ngrams(NGRAM_ORDERS):
            valid = window.room >= order
            for offset in range(1, order - 1):
                valid &= is_letter[offset : offset + len(valid)]
            yield window, hashes, valid


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 1 << 20):
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            texts = batch["text"].filter(language_ids == language_id)
            valid_hashes = np.concatenate(
                [hashes[valid] for _, hashes, valid in _hash_letter_ngrams(texts)]
            )
            ngrams, counts = np.unique(valid_hashes.view(np.int64), return_counts=True)
            columns = [np.full(len(ngrams), language_id, np.int64), ngrams, counts]
            yield pa.record_batch(columns, ["language", "ngram", "count"])


def _probe_slots(hashes: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """Yield the slot indices of ``hashes`` for each probe. ``n_slots`` must be a power of two."""
    shift = np.uint64(65 - n_slots.bit_length())
    for probe in range(N_PROBES):
        hashes = mix_hashes(hashes) if probe else hashes
        yield (hashes >> shift).view(np.int64)


def _build_bloom_filters(
    languages: tuple[str, ...], language_ids: np.ndarray, ngrams: np.ndarray
) -> LanguageBloomFilters:
    n_slots = (
        1
        << int(
            SLOTS_PER_NGRAM * np.bincount(language_ids).max(initial=100)
        ).bit_length()
    )
    slots = np.zeros((-(-len(languages) // 8), n_slots), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language_id in range(len(languages)):
        plane = slots[language_id // 8]
        bit = np.uint8(1 << (language_id % 8))
        for slot in _probe_slots(ngrams[language_ids == language_id], n_slots):
            plane[slot] |= bit
        fill_ratios[language_id] = np.count_nonzero(plane & bit) / n_slots
    return LanguageBloomFilters(languages, slots, fill_ratios**N_PROBES)
