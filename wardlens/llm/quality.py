"""Quality scores from kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training only
needs fixed-size normal equations, aggregated across the partitions of all labelled documents.
Isotonic regression then calibrates the ridge scores into probabilities. It is fitted on
leave-one-out scores, which have a closed form for ridge regression, so no holdout set is needed.
"""

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import binary_labels, reduce_partitions
from wardlens.llm.texts import WINDOW_CHARACTERS, CharacterMap, sanitise_text
from wardlens.operators.frames import materialize

CHARACTER_CLASSES = (
    "upper_case",
    "other_letters",
    "digits",
    "blanks",
    "punctuation",
    "symbols",
)
STATISTICS = (
    *CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "distinct_word_pairs",
    "commonest_word",
    "distinct_lines",
    "compressed_size",
)
PUNCTUATION = ".,;:?'\"()-"
CALIBRATION_BINS = 200
EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus a trailing bias column."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
    ):
        """Sample random features for the kernel ``exp(-|(x - y) / length_scales|**2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights with an isotonic calibration curve (``knots``, ``levels``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.levels
        )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` vector computed over each document's full text.

    Values are always finite, and all zero for empty or null text. This is the only scan of the
    text, so persist the result to reuse it for both training and scoring.
    """

    def compute_statistics(texts):
        class_map = CharacterMap(_classify_character)
        return pa.array(
            [_compute_text_statistics(t.as_py(), class_map) for t in texts],
            pa.list_(pa.float64()),
        )

    statistics = F.arrow_udf(compute_statistics, "array<double>")(sanitise_text())
    return docs.select("doc_id", statistics.alias("statistics"))


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train on every row of ``statistics`` that has a 0/1 ``label_col`` value in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. If only one class
    is present, every score equals that class. If there are no labels, every score is 0.5.
    """
    train_df = materialize(statistics.join(binary_labels(labels, label_col), "doc_id"))
    n_rows, mean, stddev = _compute_moments(train_df)
    # Coalesce because each partition returns a full matrix, which is larger than a small partition.
    train_df = train_df.coalesce(1 + n_rows // EXAMPLES_PER_TASK)
    features = FourierFeatures.draw(mean, bandwidth * stddev, n_features, seed)

    def accumulate_equations(batches, acc):
        for batch in batches:
            design = features(_to_matrix(batch["statistics"]))
            acc += design.T @ np.column_stack([design, batch["label"].to_numpy()])

    equations = reduce_partitions(
        train_df, accumulate_equations, (n_features + 1, n_features + 2)
    )
    gram_inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(n_features + 1))
    weights = gram_inverse @ equations[:, -1]

    def bin_leave_one_out_scores(batches, acc):
        for batch in batches:
            design = features(_to_matrix(batch["statistics"]))
            targets = batch["label"].to_numpy()
            leverage = (design @ gram_inverse * design).sum(axis=1)
            scores = np.clip(
                (design @ weights - leverage * targets) / (1 - leverage), 0, 1
            )
            bin_indices = np.rint(scores * (CALIBRATION_BINS - 1)).astype(int)
            for row, values in zip(acc, (None, scores, targets)):
                row += np.bincount(bin_indices, values, CALIBRATION_BINS)

    bins = reduce_partitions(train_df, bin_leave_one_out_scores, (3, CALIBRATION_BINS))
    return QualityModel(features, weights, *fit_isotonic_curve(*bins))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of good quality) for every row."""
    score_udf = F.arrow_udf(
        lambda rows: pa.array(model.probabilities(_to_matrix(rows))), "double"
    )
    return statistics.select("doc_id", score_udf("statistics").alias("score"))


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on the bins and return each pool's mean score and label."""
    pools = []
    for pool in np.column_stack([counts, score_sums, label_sums])[counts > 0]:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, scores, labels = np.array(pools or [[1, 0.5, 0.5]]).T
    return scores / sizes, labels / sizes


def _compute_moments(train_df: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each statistic's mean and standard deviation (floored above zero)."""
    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    n_rows, means, stddevs = train_df.agg(
        F.count("*"),
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in stat_cols)),
        F.array(
            *(F.greatest(F.stddev_pop(column), F.lit(0.02)) for column in stat_cols)
        ),
    ).first()
    return n_rows, np.array(means), np.array(stddevs)


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _classify_character(character: str) -> int:
    """Return the index of the first matching class in ``CHARACTER_CLASSES``."""
    predicates = (
        str.isupper,
        str.isalpha,
        str.isdigit,
        str.isspace,
        PUNCTUATION.__contains__,
    )
    return next(
        (i for i, matches in enumerate(predicates) if matches(character)),
        len(predicates),
    )


def _compute_text_statistics(text: str, class_map: CharacterMap) -> list[float]:
    counts = np.zeros(len(CHARACTER_CLASSES))
    for start in range(0, len(text), WINDOW_CHARACTERS):
        encoded = text[start : start + WINDOW_CHARACTERS].encode("utf-32-le")
        counts += np.bincount(
            class_map(np.frombuffer(encoded, np.uint32)), minlength=len(counts)
        )
    class_ratios = (counts / max(len(text), 1)).tolist()
    words = text.split()
    if not words:
        return class_ratios + [0.0] * (len(STATISTICS) - len(class_ratios))
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    utf8_bytes = text.encode()
    return [
        *class_ratios,
        np.log(len(words)),
        np.log(len(text) / len(words)),
        np.log(len(words) / len(lines)),
        len(word_counts) / len(words),
        (len(set(zip(words, words[1:]))) + 1) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        len(set(lines)) / len(lines),
        min(len(zlib.compress(utf8_bytes, 1)) / len(utf8_bytes), 1.0),
    ]
