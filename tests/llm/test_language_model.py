"""Test the language model's counts, gradients, normalisation and gain over a unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import to_tuples
from tests.llm.samples import EDGE_CASE_ROWS, ascii_words, random_text
from wardlens.llm import queries
from wardlens.llm.language_model import fit_language_model, score_texts
from wardlens.llm.log_bilinear import (
    Parameters,
    Scorer,
    contrastive_gradient,
    initial_state,
)

N_UNITS = 7


@pytest.fixture
def flat():
    n_params = initial_state(N_UNITS, dimension=3, seed=0).shape[1]
    return np.random.default_rng(0).normal(size=n_params).astype(np.float32)


def test_contrastive_gradient_matches_finite_differences(flat):
    rng = np.random.default_rng(1)
    context_ids, target_ids, noise_ids = (
        rng.integers(N_UNITS, size=shape) for shape in [(2, 6), 6, (2, 4)]
    )

    def loss(params):
        contexts, targets, positions = Parameters.of(params, N_UNITS)
        predicted = (contexts[context_ids] * positions[:, None]).sum(axis=0)
        logits = predicted @ targets[:, :-1].T + targets[:, -1] - math.log(4)
        positive_loss = np.logaddexp(0, -logits[range(6), target_ids])
        return positive_loss.sum() + sum(
            np.logaddexp(0, logits[n, noise_ids[n // 3]]).sum() for n in range(6)
        )

    actual = np.zeros_like(flat)
    model = Parameters.of(flat, N_UNITS)
    gradients = Parameters.of(actual, N_UNITS)
    contrastive_gradient(model, context_ids, target_ids, noise_ids, gradients)
    expected = [
        (loss(flat + step) - loss(flat - step)) / 2e-6
        for step in np.eye(len(flat)) / 1e6
    ]
    assert actual == pytest.approx(expected, abs=1e-3)


def test_next_unit_probabilities_sum_to_one(flat):
    scorer = Scorer(flat, np.arange(1, N_UNITS + 1) / 28)
    for context in ([], [3], [2, 5], [4, 0]):
        log_probs = [
            scorer.log_probabilities(np.array([*context, unit]))[-1]
            for unit in range(N_UNITS)
        ]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_token_counts_are_exact_and_score_depends_on_word_order(
    documents, no_broadcast
):
    rng = random.Random(2)
    train_rows = [
        (n, "Red fox runs far. " * 40 + random_text(rng, 20, "abc")) for n in range(200)
    ]
    train_rows += EDGE_CASE_ROWS[::2]
    model = fit_language_model(
        documents(train_rows), n_words=6, n_classes=5, max_common_tokens=20
    )
    rows = [
        (-1, "red fox runs far."),
        (-2, "far. runs fox red"),
        *train_rows[:20],
        *EDGE_CASE_ROWS,
    ]
    scored_rows = to_tuples(score_texts(documents(rows), model))

    counts = Counter(
        token for _, text in train_rows for token in [*ascii_words(text), None]
    )
    assert len(scored_rows) == len(rows)
    assert (model.total, model.distinct) == (counts.total(), len(counts))
    assert model.units.masses.sum() == counts.total() + len(counts) + 5
    for doc_id, n_tokens, n_known, base_score, score in scored_rows:
        token_counts = [
            counts[token] for token in [*ascii_words(dict(rows)[doc_id]), None]
        ]
        log_probs = [
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        ]
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert base_score == pytest.approx(sum(log_probs)) and -math.inf < score < 0
    scores = {row[0]: row[-1] for row in scored_rows}
    assert scores[-1] > scores[-2] + 2


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_model_fit_on_empty_corpus_scores_all_rows(documents, rows):
    scored_rows = to_tuples(
        score_texts(documents(rows), fit_language_model(documents([]), merges=1))
    )
    assert len(scored_rows) == len(rows)
    assert all(row[2:4] == (0, 0) and row[4] < 0 for row in scored_rows)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, realistic):
    held_out = (
        queries.language_model_scores(spark, realistic)
        .where("held_out")
        .toPandas()
        .sum()
    )
    assert (held_out.score - held_out.base_score) / held_out.n_tokens > 0.2
