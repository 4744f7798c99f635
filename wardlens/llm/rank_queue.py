"""Byte-pair merging with a priority queue backed by a hierarchical bitmap.

The symbols of many pre-tokens are stored in one linked list. Each adjacent pair that forms a token
is queued in the bucket for its rank, and a tree of 64-bit words locates the lowest non-empty bucket
with one find-first-set per level. A merge enqueues its two new pairs, and stale entries are skipped
when popped (lazy deletion). Nothing is rescanned and each bucket is merged in a few vectorised
operations, so a million-byte pre-token costs no more than a million bytes of short pre-tokens.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

NO_RANK = np.iinfo(np.int32).max

# Lookup and sorting use 10x the memory of the pairs, so the initial pairs are enqueued in chunks.
PAIRS_PER_STEP = 1 << 18


class RankQueue:
    """A bucket queue of positions, popped in ascending rank order.

    In the leaf level of the bitmap, a rank's bit is set while its bucket is non-empty. In higher
    levels, a bit is set while its child word is non-zero. Each bucket is a single buffer of 32-bit
    positions: most pushes add only a few, so one array per push would be mostly overhead.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, bytearray] = defaultdict(bytearray)
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping ``NO_RANK`` entries."""
        order = ranks.argsort()[: np.count_nonzero(ranks != NO_RANK)]
        ranks = ranks[order]
        packed = positions[order].astype(np.int32, copy=False).data
        starts = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        for start, stop in pairwise([0, *starts, len(ranks)] if len(ranks) else []):
            rank = int(ranks[start])
            if rank not in self._buckets:
                self._mark(rank)
            self._buckets[rank] += packed[start:stop]

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all of its positions."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.frombuffer(self._buckets.pop(rank), np.int32)

    def _mark(self, index: int) -> None:
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] |= 1 << bit


class BytePairMerger:
    """Merges adjacent pairs that form a token, lowest rank first and leftmost first on ties."""

    def __init__(self, ranks: Mapping[bytes, int]):
        # An out-of-vocabulary sentinel id separates pre-tokens and never merges.
        self._gap = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pair_ranks[np.iinfo(np.int64).max] = NO_RANK
        self._pairs = np.array(sorted(pair_ranks), np.int64)
        self._pair_ranks = np.array(
            [pair_ranks[pair] for pair in self._pairs.tolist()], np.int32
        )

    def __call__(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-token bytes delimited by ``offsets`` and return token ids and their offsets."""
        ids = np.insert(self._byte_ids[data], offsets, self._gap)
        separators = offsets + np.arange(len(offsets))
        prev_pos = np.arange(-1, len(ids) - 1, dtype=np.int32)
        next_pos = prev_pos + 2
        # Rank of the pair starting at each position. Queue entries with any other rank are stale.
        current_ranks = np.full(len(ids), NO_RANK, np.int32)
        queue = RankQueue(self._gap)
        for start in range(0, len(ids) - 1, PAIRS_PER_STEP):
            lefts = np.arange(
                start, min(start + PAIRS_PER_STEP, len(ids) - 1), dtype=np.int32
            )
            current_ranks[lefts] = self._rank_of(ids[lefts], ids[lefts + 1])
            queue.push(current_ranks[lefts], lefts)
        while queue:
            rank, positions = queue.pop()
            positions = np.sort(positions[current_ranks[positions] == rank])
            if not len(positions):
                continue
            lefts = _drop_overlapping_pairs(positions, next_pos)
            prev_ranks = self._rank_of(ids[prev_pos[lefts]], rank)
            next_ranks = self._rank_of(rank, ids[next_pos[next_pos[lefts]]])
            self_pair_rank = self._rank_of(rank, rank)
            if min(prev_ranks.min(), next_ranks.min(), self_pair_rank) < rank:
                # A new pair takes priority over the rest of this bucket, which never happens with
                # a learned merge order. Fall back to one merge per pre-token.
                first = np.unique(
                    np.searchsorted(separators, lefts), return_index=True
                )[1]
                lefts = lefts[first]
                prev_ranks = prev_ranks[first]
                next_ranks = next_ranks[first]
                queue.push(current_ranks[positions], positions)
            rights = next_pos[lefts]
            successors = next_pos[rights]
            adjacent = np.flatnonzero(successors[:-1] == lefts[1:])
            next_ranks[adjacent], prev_ranks[adjacent + 1] = self_pair_rank, NO_RANK
            ids[lefts], ids[rights] = rank, -1
            next_pos[lefts], prev_pos[successors] = successors, lefts
            predecessors = prev_pos[lefts]
            current_ranks[rights], current_ranks[predecessors], current_ranks[lefts] = (
                NO_RANK,
                prev_ranks,
                next_ranks,
            )
            queue.push(
                np.concatenate([prev_ranks, next_ranks]),
                np.concatenate([predecessors, lefts]),
            )
        ids = ids[ids >= 0]
        return ids[ids != self._gap], np.flatnonzero(ids == self._gap) - np.arange(
            len(offsets)
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], NO_RANK
        )


def _drop_overlapping_pairs(lefts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (e.g. "aaaa"), starting from the left."""
    overlaps = np.append(False, next_pos[lefts[:-1]] == lefts[1:])
    if not overlaps.any():
        return lefts
    index = np.arange(len(lefts))
    return lefts[(index - np.maximum.accumulate(np.where(overlaps, 0, index))) % 2 == 0]
