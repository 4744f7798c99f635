"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    ascii_words,
    to_multiset,
    random_text,
    run_sql,
)
from wardlens.llm import queries
from wardlens.llm.minhash import MinHash
from wardlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def shingles(text, width):
    words = ascii_words(text)
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def brute_force_groups(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets.keys() - {None}, 2):
        if shingle_sets[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                key: low if root == high else root for key, root in component.items()
            }
    return [
        (key, len(shingle_sets[key]), component[key], component[key] == key)
        for key, _ in rows
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1, "uvwxyz")
    return " ".join(words)


@pytest.mark.parametrize("size", [6, 60, 3_000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng = random.Random(size)
    minhash = MinHash(shingle_words=1)
    estimates = []
    for _ in range(30):
        words = [str(rng.random()) for _ in range(size)]
        texts = [" ".join(words[size // 6 :]), " ".join(words[: -size // 6])]
        (sketches,) = minhash.sketch(
            [pa.record_batch({"doc_id": [1, 2], "text": texts})]
        )
        estimates.append(np.equal(*map(list, sketches["signature"].to_pylist())).mean())
    assert (
        np.mean(estimates) == pytest.approx(2 / 3, abs=0.025)
        and np.std(estimates) < 0.06
    )


@pytest.mark.parametrize(("width", "tile_weight"), [(2, 8), (5, 1_000)])
def test_groups_match_brute_force_near_threshold(
    documents, no_broadcast, width, tile_weight
):
    rng = random.Random(width)
    base_text = random_text(rng, 40 * width)
    shared_prefix = random_text(rng, 80)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(90)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(5, 40))}" for _ in range(40)
    ]
    texts += [texts[0].upper()] * 60 + [random_text(rng, 40 * width)]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    # Boundary cases: at the similarity threshold, just below it, and shorter than a shingle.
    letters = "a b c d e f g h i j".split()
    texts += [" ".join(letters[: width + extra]) for extra in (2, 3, 4)] + [
        "Hi",
        " hi\n",
        "",
    ]
    rows = [*zip(rng.sample(range(-300, 300), len(texts)), texts), *EDGE_CASE_ROWS]

    groups_df = group_near_duplicates(documents(rows), MinHash(width), tile_weight)
    assert to_multiset(groups_df) == to_multiset(brute_force_groups(rows, width))


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    text = random_text(random.Random(1), 100)
    docs = documents(
        [(3, text), (2, f"{text} more"), (2, f"{text} more"), *EDGE_CASE_ROWS]
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        documents({(2, f"{text} more"), *EDGE_CASE_ROWS})
    )


def test_empty_table_has_no_groups(documents):
    assert group_near_duplicates(documents([])).count() == 0


def test_groups_match_reference_sql(spark, realistic):
    expected = run_sql(realistic, queries.get_reference_sql("near_duplicate_groups"))
    assert_same_rows(queries.near_duplicate_groups(spark, realistic), expected)
