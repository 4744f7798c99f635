"""Toxicity scores from a linear classifier on character n-grams.

Based on Wang and Manning, "Baselines and Bigrams" (2012): each n-gram feature is scaled by its
naive Bayes log-count ratio and fed to a logistic regression. A feature is the square root of the
n-gram's density (count per page of text), so a few insults still affect the score of a long text
while a single spurious match does not. The ratios are also computed from densities, because a long
non-toxic text contains most n-grams at least once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import binary_labels, reduce_partitions
from wardlens.llm.texts import sanitise_text, split_batches, iter_text_windows
from wardlens.operators.frames import materialize

PAGE_CHARACTERS = 2_000
LONG_SENTENCE = 40
TRAINING_ROWS_PER_TASK = 2_000
CANDIDATES_PER_FEATURE = 32

# Keep chunks small: counting all n-grams uses over 100x the memory of the input text.
COUNTING_BYTES = 1 << 18

# Cap each text's contribution to an n-gram's density, and quantise it so that sums are exact.
MAX_DENSITY, DENSITY_STEPS = 3, 1_024


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes the lowercased character n-grams of full texts into ``2 ** bits`` buckets."""

    orders: tuple[int, ...] = (3, 4, 5, 6)
    bits: int = 22

    def counts(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return a COO matrix (text index, bucket, count), filtered by ``bucket_mask`` if given."""
        window_counts = [np.empty((2, 0), np.int64)]
        for window in iter_text_windows(texts, max(self.orders)):
            text_indices, keys = window.owners(), []
            for order, hashes in window.ngrams(self.orders):
                buckets = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
                valid = window.room >= order
                positions = np.flatnonzero(
                    valid if bucket_mask is None else valid & bucket_mask.take(buckets)
                )
                keys.append(text_indices[positions] << self.bits | buckets[positions])
            window_counts.append(np.unique(np.concatenate(keys), return_counts=True))
        keys, counts = np.hstack(window_counts)
        # Sum counts by key, since a text that spans several windows can repeat a key in each.
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        rows, buckets = np.divmod(keys[order[group_starts]], 1 << self.bits)
        return rows, buckets, np.add.reduceat(counts[order], group_starts)

    def features(self, texts: pa.Array, buckets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a COO matrix (text index, index into the sorted ``buckets``, feature value)."""
        bucket_mask = np.zeros(1 << self.bits, bool)
        bucket_mask[buckets] = True
        rows, matched_buckets, counts = self.counts(texts, bucket_mask)
        pages = 1 + pc.utf8_length(texts).to_numpy() / PAGE_CHARACTERS
        return (
            rows,
            np.searchsorted(buckets, matched_buckets),
            np.sqrt(counts / pages[rows]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram buckets with their log-count ratios and learned weights."""

    ngrams: HashedNgrams
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = self.ngrams.features(texts, self.buckets)
        logits = np.bincount(
            rows, values * (self.ratios * self.weights)[columns], len(texts)
        )
        return _sigmoid(logits + self.bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_training_rows: int = 24_000,
    max_features: int = 4_096,
    max_nonzeros: int = 1_500_000,
    ngrams: HashedNgrams = HashedNgrams(),
) -> ToxicityModel:
    """Train on the documents that have a 0/1 ``label_col`` value in ``labels``.

    Up to ``max_training_rows`` ids are sampled by hash, and their texts are deduplicated. N-grams
    are counted on the executors: document frequencies for all, then densities for the top
    candidates. Only a sparse matrix of at most ``max_features`` columns is collected for the
    regression. The most frequent n-grams are dropped if it would exceed ``max_nonzeros`` entries.
    With fewer than two classes, all texts get the same score.
    """
    train_df = _sample_training_examples(
        docs, binary_labels(labels, label_col), max_training_rows
    )
    label_counts = dict(train_df.groupBy("label").count().collect())
    class_sizes = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    doc_freqs = _count_document_frequencies(train_df, ngrams, class_sizes)
    toxic_buckets, _ = _rank_by_g_statistic(doc_freqs, class_sizes)
    candidates = np.sort(toxic_buckets[: max_features * CANDIDATES_PER_FEATURE])

    densities = _sum_densities(train_df, ngrams, candidates)
    totals = class_sizes * MAX_DENSITY
    order, g_stats = _rank_by_g_statistic(densities, totals)
    # Multiple testing: some n-grams look significant by chance, so the cutoff grows with their count.
    cutoff = min(np.log(1 + len(toxic_buckets)), g_stats.max(initial=0) / 3)
    ranked = candidates[order[g_stats > cutoff][:max_features]]
    nonzeros = doc_freqs[:, ranked].sum(axis=0)
    rarest_first = np.argsort(nonzeros, kind="stable")
    ranked = ranked[
        np.sort(rarest_first[np.cumsum(nonzeros[rarest_first]) <= max_nonzeros])
    ]
    buckets = np.sort(ranked)
    class_rates = (densities[:, np.searchsorted(candidates, buckets)] + 1) / (
        totals[:, None] + 2
    )
    ratios = np.log(class_rates[1] / class_rates[0])

    rows, columns, values, targets = _build_training_matrix(train_df, ngrams, buckets)
    column_order = np.searchsorted(buckets, ranked)
    weights, bias = _fit_logistic_regression(
        rows, columns, values * ratios[columns], targets, column_order
    )
    active = weights > 0
    return ToxicityModel(ngrams, buckets[active], ratios[active], weights[active], bias)


def predict_toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the toxicity probability of the full text. Empty or null text gets the lowest score."""
    return F.arrow_udf(lambda texts: pa.array(model.probabilities(texts)), "double")(
        sanitise_text(text)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates, without a shuffle."""
    return docs.select("doc_id", predict_toxicity(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(predict_toxicity(model) < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts, broadcasting the sampled ids so that only their texts are shuffled.

    Many near-duplicates of one toxic text would make its harmless n-grams look predictive. They
    usually share the same minimum-hash long sentence, so it is used as the deduplication key.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sentences = F.filter(
        F.split("text", r"\."), lambda part: F.octet_length(part) >= LONG_SENTENCE
    )
    min_hash = F.array_min(
        F.transform(sentences, lambda sentence: F.xxhash64(sentence))
    )
    return materialize(
        labelled_docs.select(sanitise_text(), "label")
        .withColumn(
            "key", F.xxhash64(F.coalesce(min_hash, F.xxhash64("text")), "label")
        )
        .groupBy("key", "label")
        .agg(F.max("text").alias("text"))
        .repartition(-(-max_rows // TRAINING_ROWS_PER_TASK))
    )


def _count_document_frequencies(
    train_df: DataFrame, ngrams: HashedNgrams, class_sizes: np.ndarray
) -> np.ndarray:
    """Return the document frequency of each bucket, per class."""

    def accumulate_counts(batches, acc):
        for chunk in split_batches(batches, COUNTING_BYTES):
            rows, buckets, _ = ngrams.counts(chunk["text"])
            classes = chunk["label"].to_numpy().astype(np.int64)[rows]
            np.add.at(
                acc.reshape(-1), classes << ngrams.bits | buckets, acc.dtype.type(1)
            )

    count_dtype = np.min_scalar_type(int(class_sizes.max()))
    return reduce_partitions(
        train_df, accumulate_counts, (2, 1 << ngrams.bits), count_dtype
    )


def _sum_densities(
    train_df: DataFrame, ngrams: HashedNgrams, buckets: np.ndarray
) -> np.ndarray:
    """Sum the capped densities (counts per page) by class for each of the sorted ``buckets``."""
    if not len(buckets):
        return np.zeros((2, 0))

    def accumulate_densities(batches, acc):
        for chunk in split_batches(batches, COUNTING_BYTES):
            rows, columns, values = ngrams.features(chunk["text"], buckets)
            classes = chunk["label"].to_numpy().astype(np.int64)[rows]
            quantised = np.ceil(
                np.minimum(values**2, MAX_DENSITY) * DENSITY_STEPS
            ).astype(np.int64)
            np.add.at(acc.reshape(-1), classes * len(buckets) + columns, quantised)

    return (
        reduce_partitions(train_df, accumulate_densities, (2, len(buckets)), np.int64)
        / DENSITY_STEPS
    )


def _rank_by_g_statistic(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns overrepresented in the toxic class and their G statistics, highest first."""
    columns = np.flatnonzero(counts[1])
    columns = columns[
        counts[1, columns] * float(totals[0]) > counts[0, columns] * float(totals[1])
    ]
    present = counts[:, columns].astype(float)
    g_stats = np.zeros(len(columns))
    if not len(columns):
        return columns, g_stats
    for observed in (present, totals[:, None] - present):
        for class_counts, class_prior in zip(observed, totals / totals.sum()):
            expected = np.maximum(observed.sum(axis=0), 1) * class_prior
            g_stats += 2 * class_counts * np.log(np.maximum(class_counts, 1) / expected)
    order = np.argsort(-g_stats, kind="stable")
    return columns[order], g_stats[order]


def _build_training_matrix(
    train_df: DataFrame, ngrams: HashedNgrams, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collect COO features (row, column, value) and labels, sorted by content hash for determinism."""

    def extract_features(batches):
        for chunk in split_batches(batches, COUNTING_BYTES):
            rows, columns, values = ngrams.features(chunk["text"], buckets)
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
            flat_arrays = (columns.astype(np.int32), values.astype(np.float32))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, entries) for entries in flat_arrays
            ]
            yield pa.record_batch(
                [chunk["key"], chunk["label"], *list_arrays], field_names
            )

    field_names = ["key", "label", "columns", "values"]
    features_df = train_df.mapInArrow(
        extract_features, "key long, label int, columns array<int>, values array<float>"
    )
    table = features_df.toArrow().sort_by("key")
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in field_names[2:]
    )
    return rows, columns, values, table["label"].to_numpy()


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    column_order: np.ndarray,
    l1: float = 1.0,
    l2: float = 3.0,
    n_epochs: int = 40,
) -> tuple[np.ndarray, float]:
    """Fit elastic-net weights and a bias by coordinate descent with Newton steps.

    Weights are constrained to be non-negative, so adding harmless words cannot cancel toxic ones.
    """
    by_column = np.argsort(columns, kind="stable")
    rows, values = rows[by_column], values[by_column]
    offsets = np.searchsorted(columns[by_column], np.arange(len(column_order) + 1))
    weights = np.zeros(len(column_order))
    bias = np.log((targets.sum() + 0.1) / (len(targets) - targets.sum() + 0.9))
    logits = np.zeros(len(targets))
    for epoch in range(n_epochs if len(weights) else 0):
        for column in (
            column_order[weights[column_order] > 0] if epoch % 5 else column_order
        ):
            indices, feature = (
                arr[offsets[column] : offsets[column + 1]] for arr in (rows, values)
            )
            probs = _sigmoid(logits[indices] + bias)
            gradient = feature @ (probs - targets[indices]) + l1 + l2 * weights[column]
            step = -gradient / (feature**2 @ (probs * (1 - probs)) + l2)
            step = max(step / max(1, np.abs(step * feature).max()), -weights[column])
            weights[column] += step
            logits[indices] += step * feature
        probs = _sigmoid(logits + bias)
        bias -= np.clip((probs - targets).sum() / (probs @ (1 - probs)), -1, 1)
    return weights, float(bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
