"""Tests for the block-join vector search against a brute-force reference."""

import math
from itertools import accumulate

import numpy as np
import pytest

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.samples import run_sql
from wardlens.llm import queries
from wardlens.llm.vector_search import nearest_neighbours, quantise, score_bounds

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string, row string"


def brute_force_neighbours(query_rows, corpus_rows, k):
    for query_id, query in sorted(query_rows):
        scores = {}
        for vec_id, vector in corpus_rows:
            if vec_id != query_id and len(vector) == len(query):
                *_, score = accumulate(a * b for a, b in zip(query, vector))
                scores[vec_id] = max(score, scores.get(vec_id, -math.inf))
        nearest = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(nearest, start=1)
        )


@pytest.mark.parametrize("length", [1, 64, 2_000])
def test_score_bounds_are_valid_and_tight(length):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(60, length)) * 10.0 ** rng.integers(-20, 20, (60, 1))
    lower, upper = score_bounds(quantise(vectors), quantise(vectors))
    exact = vectors @ vectors.T
    norms = np.linalg.norm(vectors, axis=1)
    assert ((lower <= exact) & (exact <= upper)).all()
    assert (upper - lower < 0.05 * np.outer(norms, norms)).all()


@pytest.mark.parametrize("block_bytes", [6_000, 1 << 20])
def test_nearest_neighbours_match_brute_force(frame, monkeypatch, block_bytes):
    monkeypatch.setattr("wardlens.llm.vector_search.TILE_CANDIDATES", 50)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(200, 8)) * rng.uniform(0.1, 3, (200, 1))).tolist()
    vectors += [[4.0] * 8] * 100 + [[1.0, 2.0], [-1.0, 0.0], [1e-30, 0.0]]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    query_rows = rows[::7] + rows[-1:]
    rows += [rows[250], (rows[1][0], [3.0] * 8), (rows[1][0], [5.0] * 8)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *([bad] + [9.0] * 7 for bad in (None, math.nan, -math.inf)),
    ]
    invalid_rows = [*enumerate(invalid_vectors, start=1_000), (None, [9.0] * 8)]

    actual = nearest_neighbours(
        frame(query_rows + invalid_rows, VECTORS_SCHEMA),
        frame(rows + invalid_rows, VECTORS_SCHEMA),
        k=5,
        block_bytes=block_bytes,
    )
    assert sorted(to_tuples(actual)) == list(
        brute_force_neighbours(query_rows, rows, 5)
    )


def test_empty_queries_or_corpus_return_no_rows(frame):
    single_df = frame([(1, [1.0])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    assert [
        nearest_neighbours(*inputs).count()
        for inputs in [(single_df, empty_df), (empty_df, single_df)]
    ] == [0, 0]


def test_embedding_neighbours_have_full_recall(spark, large):
    expected = run_sql(large, queries.get_reference_sql("embedding_neighbours"))
    assert_same_rows(queries.embedding_neighbours(spark, large), expected)
