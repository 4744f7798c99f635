"""Test BPE against tiktoken and unigram token counts against exhaustive segmentation."""

import base64
import random
import struct
from functools import cache
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import to_tuples, values
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset, read
from wardlens.llm import queries
from wardlens.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    read_vocabulary,
)
from wardlens.llm.rank_queue import NO_RANK, RankQueue
from wardlens.llm.token_counts import WORD_START, PrefixTrie, count_tokens

PIECE_SCORES = {
    WORD_START: -3.0,
    "a": -3.0,
    "b": -4.0,
    "aa": -6.0,
    "aaaa": -7.0,
    f"{WORD_START}it": -1.0,
}


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(queries.resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    fields = queries.resolve_tokenizer_path(queries.RANKS_FILE).read_bytes().split()
    return build_reference_encoder(
        dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    documents, vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr("wardlens.llm.byte_pairs.SLICE_BYTES", 20)
    monkeypatch.setattr("wardlens.llm.byte_pairs.MAX_SLICES", 2)
    long_word = "".join(random.Random(1).choices("etaoinshré日", k=100_000))
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_word),
        (2, "<|endoftext|>" + " " * 999 + "=" * 1_001),
    ]
    encoded_df = encode(documents(rows), vocabulary)
    ids_per_row = [expected_ids(text or "") for _, text in rows]
    assert to_tuples(encoded_df) == [
        (row[0], ids, len(ids)) for row, ids in zip(rows, ids_per_row)
    ]
    assert to_tuples(decode(encoded_df, vocabulary)) == [
        (n, (text or "").encode()) for n, text in rows
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(st.randoms(use_true_random=True))
def test_bpe_merges_match_tiktoken_for_arbitrary_rank_order(rng):
    tokens = [bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)]
    tokens = [*(bytes([value]) for value in range(256)), *dict.fromkeys(tokens)]
    ranks = {token: 17 * i for i, token in enumerate(tokens)}
    words = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(8)]
    assert Vocabulary(ranks).encode(words).to_pylist() == list(
        map(build_reference_encoder(ranks), words)
    )


@pytest.mark.parametrize("step", [1, 2, 7])
def test_bpe_is_independent_of_queue_batch_size(
    vocabulary, expected_ids, monkeypatch, step
):
    monkeypatch.setattr("wardlens.llm.rank_queue.PAIRS_PER_STEP", step)
    words = [" unbelievably", "a" * 33, "", "日本語", " Straßenbahn"]
    assert vocabulary.encode(words).to_pylist() == list(map(expected_ids, words))
    assert vocabulary.encode([]).to_pylist() == []


def test_rank_queue_pops_entire_lowest_rank_bucket():
    queue = RankQueue(5_000)
    queue.push(np.array([4_096, 63, NO_RANK, 64, 63]), np.arange(5))
    popped = [queue.pop()]
    queue.push(np.array([4_096, 63, 0]), np.array([5, 6, 7]))
    while queue:
        popped.append(queue.pop())
    expected = [(63, [1, 4]), (0, [7]), (63, [6]), (64, [3]), (4_096, [0, 5])]
    assert [(rank, sorted(positions)) for rank, positions in popped] == expected


def test_invalid_token_ids_decode_to_null(frame, vocabulary, expected_ids):
    id_lists = [None, [None], [-1], [10**6], [], expected_ids("ok")]
    decoded_df = decode(
        frame(enumerate(id_lists), "doc_id long, token_ids array<int>"), vocabulary
    )
    assert values(decoded_df, "decoded") == [None, None, None, None, b"", b"ok"]


def test_bpe_digests_match_tiktoken(spark, realistic, expected_ids):
    expected = []
    for doc_id, text in read(realistic, "documents")[["doc_id", "text"]].values:
        ids = expected_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert to_multiset(queries.byte_pair_digests(spark, realistic)) == to_multiset(
        expected
    )


def reference_token_count(word, pieces):
    @cache
    def min_cost_and_count(suffix):
        candidates = [
            (piece, score, 1)
            for piece, score in pieces.items()
            if suffix.startswith(piece)
        ]
        if suffix and suffix[0] not in pieces:
            candidates.append(
                (suffix[0], min(pieces.values()) - 10, len(suffix[0].encode()))
            )
        paths = (
            (score, n, *min_cost_and_count(suffix[len(piece) :]))
            for piece, score, n in candidates
        )
        return min(
            ((cost - score, count + n) for score, n, cost, count in paths),
            default=(0, 0),
        )

    return min_cost_and_count(word)[1]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
    ),
    st.lists(st.text("abé", max_size=12), max_size=12),
    st.sampled_from([5, 1_000]),
)
def test_trie_token_count_matches_optimal_segmentation(pieces, words, max_nodes):
    trie = PrefixTrie(pieces, max_nodes)
    assert list(map(trie.count, words)) == [
        reference_token_count(word, pieces) for word in words
    ]


def test_trie_scores_shared_prefix_once():
    trie = PrefixTrie(PIECE_SCORES)
    assert [trie.count(word) for word in ("aaaab", "aaaa", "aab", "aaaab")] == [
        2,
        1,
        2,
        2,
    ]
    assert len(trie) == 1 + len("aaaab") + len("b")


def test_count_tokens_handles_edge_case_rows(documents):
    def get_expected_counts(text):
        if text and len(text) == 70_000:
            return 1, 1 + 70_000 // 4
        words = [WORD_START + word.decode() for word in (text or "").encode().split()]
        return len(words), sum(
            reference_token_count(word, PIECE_SCORES) for word in words
        )

    expected = [(doc_id, *get_expected_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert to_tuples(count_tokens(documents(EDGE_CASE_ROWS), PIECE_SCORES)) == expected


def test_unigram_token_counts_approximate_sentencepiece(spark, realistic):
    model_file = str(queries.resolve_tokenizer_path(queries.PIECES_FILE))
    texts = [" ".join(text.split()) for text in read(realistic, "documents").text]
    expected_total = sum(
        map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=model_file).encode(texts),
        )
    )
    counts = values(queries.unigram_token_counts(spark, realistic), "n_tokens")
    assert len(counts) == len(texts) and sum(counts) == pytest.approx(
        expected_total, rel=0.05
    )


def test_empty_tables(documents, vocabulary):
    assert (
        to_tuples(decode(encode(documents([]), vocabulary, digests=True), vocabulary))
        == []
    )
    assert to_tuples(count_tokens(documents([]), PIECE_SCORES)) == []
