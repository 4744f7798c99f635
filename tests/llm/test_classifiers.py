"""Test toxicity, quality and language classifiers on synthetic, edge-case and held-out data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import to_tuples, values
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset, random_text, read
from wardlens.llm import queries
from wardlens.llm.languages import (
    LanguageBloomFilters,
    fit_languages,
    identify_languages,
    keep_languages,
)
from wardlens.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality,
    fit_isotonic_curve,
    score_quality,
)
from wardlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Synthetic placeholder for a toxic term.
TOXIC_WORD = "zubwick"


def get_held_out_rows(result_df, folder, table, fold, n_folds):
    scored = result_df.toPandas()
    assert (
        len(scored) == len(read(folder, "documents"))
        and scored.score.between(0, 1).all()
    )
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in scored.doc_id
    ]
    assert list(scored.held_out) == in_fold
    return scored[scored.held_out].merge(read(folder, table))


def test_toxicity_model_fit_on_sample_detects_toxic_suffix_in_long_text(
    documents, frame
):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 30) + f" {TOXIC_WORD}" * (n % 4 == 0)) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9_000, 0),
    ]
    model = fit_toxicity(
        documents(rows + EDGE_CASE_ROWS),
        frame(labels, "doc_id long, toxic int"),
        max_training_rows=150,
    )
    long_text = random_text(rng, 20_000)
    clean_df = documents([(1, random_text(rng, 30)), (2, long_text), *EDGE_CASE_ROWS])
    toxic_df = documents(
        [(3, f"you {TOXIC_WORD.upper()}!"), (4, long_text + f" {TOXIC_WORD}" * 40)]
    )

    assert to_multiset(drop_toxic(clean_df.union(toxic_df), model)) == to_multiset(
        clean_df
    )
    scores = dict(to_tuples(score_toxicity(clean_df, model)))
    assert 0 < scores[9_000] == scores[9_001] == min(scores.values())


def test_toxicity_model_uses_term_frequency_when_clean_texts_contain_term(
    documents, frame
):
    rng = random.Random(5)
    term_counts = [8 if n % 5 == 0 else int(n % 10 != 1) for n in range(200)]
    rows = [
        (n, random_text(rng, 500) + f" {TOXIC_WORD}" * count)
        for n, count in enumerate(term_counts)
    ]
    labels = frame(
        [(n, int(term_counts[n] > 1)) for n in range(100)], "doc_id long, toxic int"
    )
    filtered_df = drop_toxic(
        documents(rows[100:]), fit_toxicity(documents(rows), labels)
    )
    assert sorted(values(filtered_df, "doc_id")) == [
        n for n in range(100, 200) if term_counts[n] <= 1
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_drop_toxic_keeps_all_rows_without_toxic_examples(documents, frame, rows):
    docs = documents(rows)
    model = fit_toxicity(
        docs, frame([(9_000, 0), (9_005, 0)], "doc_id long, toxic int")
    )
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(docs)


def test_held_out_toxicity(spark, large):
    rows = get_held_out_rows(
        queries.toxicity_scores(spark, large), large, "labels", 2, 4
    )
    assert rows.predicted[rows.toxic == 1].mean() > 0.88
    assert rows.predicted[rows.toxic == 0].mean() < 0.01


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(np.ones(3), bandwidths, 20_000, seed=1)(points)[
        :, :-1
    ]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_calibration_pools_bins_until_monotonic():
    counts = np.array([2, 1, 0, 3, 2])
    scores = np.array([0.1, 0.2, 0.3, 0.6, 0.9])
    knots, levels = fit_isotonic_curve(
        counts, counts * scores, np.array([0, 1, 0, 1, 2])
    )
    assert [*knots, *levels] == pytest.approx([0.1, 0.5, 0.9, 0, 0.5, 1])


def test_distributed_ridge_fit_matches_closed_form_solution(documents, frame):
    rng = random.Random(2)
    texts = [random_text(rng, rng.randint(20, 90)) for _ in range(160)]
    # Corrupt every fourth text to create low-quality examples.
    rows = [
        (n, t if n % 4 else t.replace(" ", "### ")) for n, t in enumerate(texts)
    ] + EDGE_CASE_ROWS
    y_true = np.arange(160) % 4 > 0
    stats_df = document_statistics(documents(rows))
    labels = frame(
        [*enumerate(map(int, y_true[:120])), (120, None)], "doc_id long, quality int"
    )
    model = fit_quality(stats_df, labels, ridge=0.1)

    design = model.features(np.array(values(stats_df, "statistics")[:120]))
    gram = design.T @ design + 0.1 * np.eye(design.shape[1])
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, design.T @ y_true[:120]), abs=1e-7
    )
    scores = np.array(values(score_quality(stats_df, model), "score"))
    assert len(scores) == len(rows) and ((scores >= 0) & (scores <= 1)).all()
    assert ((scores[:160] > 0.5) == y_true).all()


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_quality_score_defaults_to_half_without_labels(documents, frame, rows):
    stats_df = document_statistics(documents(rows))
    model = fit_quality(stats_df, frame([], "doc_id long, quality int"))
    assert values(score_quality(stats_df, model), "score") == [0.5] * len(rows)


def test_held_out_quality(spark, realistic):
    rows = get_held_out_rows(
        queries.quality_scores(spark, realistic), realistic, "labels", 0, 5
    )
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_language_id_supports_more_than_eight_languages(documents):
    rng = random.Random(3)
    alphabet = "abcdefghijklmnopqrstuvwyzαβγδεζηθ"
    letters = {f"l{n}": alphabet[3 * n : 3 * n + 4] for n in range(10)}
    rows = [
        (n, random_text(rng, 200, letters[f"l{n % 10}"]), f"l{n % 10}")
        for n in range(301)
    ]
    filters = fit_languages(
        documents(rows[100:] + EDGE_CASE_ROWS), docs_per_language=15
    )

    docs = documents(rows[:100] + EDGE_CASE_ROWS)
    predictions = {
        doc_id: rest for doc_id, *rest in to_tuples(identify_languages(docs, filters))
    }
    assert [predictions[n][0] for n in range(100)] == [lang for *_, lang in rows[:100]]
    assert min(predictions[n][1] for n in range(100)) > 0.8
    for doc_id, text in EDGE_CASE_ROWS:
        assert (predictions[doc_id][0] == "und") != any(map(str.isalpha, text or ""))
    assert predictions[9_003] == ["l0", 0.0]
    mixed_df = documents(
        [*rows[:100], *EDGE_CASE_ROWS[:5], (7, random_text(rng, 50, "жзийкл"))]
    )
    assert to_multiset(keep_languages(mixed_df, filters)) == to_multiset(
        documents(rows[:100])
    )
    assert to_multiset(keep_languages(mixed_df, filters, ["l9"])) == to_multiset(
        documents(rows[9:100:10])
    )


def test_bloom_filter_coverage_corrects_for_false_positives():
    slots = (np.random.default_rng(4).random((1, 4_096)) < 0.7).astype(np.uint8)
    filters = LanguageBloomFilters(("crowded",), slots, np.array([slots.mean() ** 2]))
    coverage, _ = filters.coverage(
        pa.array([random_text(random.Random(4), 3_000, "abcdefghijklmnop")])
    )
    assert coverage[0, 0] < 0.05


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS, [(1, None, "en"), (2, "42", "en")]]
)
def test_language_is_undetermined_without_usable_training_data(documents, rows):
    docs = documents(rows)
    assert values(identify_languages(docs, fit_languages(docs)), "lang_pred") == [
        "und"
    ] * len(rows)


def test_held_out_languages(spark, realistic):
    predictions_df = queries.language_predictions(spark, realistic)
    rows = get_held_out_rows(predictions_df, realistic, "documents", 2, 4)
    assert (rows.lang_pred == rows.lang).mean() > 0.99
