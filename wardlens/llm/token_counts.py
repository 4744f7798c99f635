"""Count tokens for a unigram tokenizer without materialising them.

A unigram tokenizer segments each pre-token into the pieces with the highest total score. The best
score for a prefix is independent of what follows it, so each task inserts its distinct pre-tokens
into a trie and computes the Viterbi score and corresponding piece count once per node. A
pre-token's count is then read from its last node.
"""

import math
from array import array
from collections.abc import Mapping
from os import PathLike, fspath

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.texts import sanitise_text, split_batches, split_words, sum_segments

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0
MAX_TRIE_NODES = 1_000_000


def read_piece_scores(path: str | PathLike) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log-probabilities.

    Unigram models store log-probabilities directly. BPE models only store integer merge ranks,
    which are converted using Zipf's law so that token counts approximate the BPE model's.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=fspath(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = enumerate(sorted(scores, key=scores.get, reverse=True), start=1)
    return {piece: -math.log(rank * harmonic_sum) for rank, piece in ranked}


class PrefixTrie:
    """A trie of pre-tokens that caches the best score and its piece count for each prefix."""

    def __init__(
        self, piece_scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
    ):
        # Index every piece suffix so the backward scan can stop as soon as no piece can match.
        suffixes = (
            piece[start:] for piece in piece_scores for start in range(1, len(piece))
        )
        self._endings = {**dict.fromkeys(suffixes, -math.inf), **piece_scores}
        self._unknown = min(piece_scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def count(self, pre_token: str) -> int:
        """Insert a pre-token and return its piece count, clearing the trie first if it is full."""
        if len(self._scores) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for code in map(ord, pre_token):
            edge = node * 0x110001 + code
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._grow(pre_token, path)
            path.append(node)
        return self._counts[node]

    def _grow(self, pre_token: str, path: list[int]) -> int:
        """Add a child node at the end of ``path``, scoring every piece that can end there."""
        scores = self._scores
        counts = self._counts
        get_score = self._endings.get
        end = len(path)
        best_score, best_count = -math.inf, 0
        if get_score(pre_token[end - 1], best_score) == best_score:
            best_score = scores[path[-1]] + self._unknown
            best_count = counts[path[-1]] + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            score = get_score(pre_token[start:end])
            if score is None:
                break
            prefix_node = path[start]
            score += scores[prefix_node]
            if score > best_score or (
                score == best_score and counts[prefix_node] < best_count
            ):
                best_score = score
                best_count = counts[prefix_node] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1


def count_tokens(
    docs: DataFrame,
    piece_scores: Mapping[str, float],
    max_trie_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``n_tokens`` per row, with zeros for null or empty text.

    Pre-tokens are split on ASCII whitespace and prefixed with the word-start marker. Whitespace
    itself is not counted. Out-of-vocabulary characters fall back to one token per UTF-8 byte. Ties
    are resolved in favour of the segmentation with fewer tokens. ``max_trie_nodes`` limits memory
    per task and does not affect the counts. No shuffle is required.
    """

    def count_partition(batches):
        trie = PrefixTrie(piece_scores, max_trie_nodes)
        for chunk in split_batches(batches):
            words = split_words(chunk["text"], lower=False)
            counts = [
                trie.count(WORD_START + word) for word in words.distinct.to_pylist()
            ]
            n_tokens = sum_segments(
                np.array(counts, np.int64)[words.codes], words.bounds
            )
            columns = [chunk["doc_id"], np.diff(words.bounds), n_tokens]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text())
    return texts.mapInArrow(count_partition, "doc_id long, n_words long, n_tokens long")
