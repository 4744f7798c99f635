"""One-permutation MinHash signatures of word shingles, and the exact Jaccard test they approximate.

Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum hash.
An empty bin copies the first non-empty bin in its own random probe order, which is the optimal
densification of Shrivastava (2017). Two signatures then match in a bin with a probability equal to
the Jaccard similarity of their shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from wardlens.llm.texts import GOLDEN_RATIO_64, mix_hashes, split_batches, split_words

SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"
MAX_BANDS = 256

# A pair at the threshold falls this many standard deviations below its expected number of matching
# bins about once in 100,000 times.
SCREEN_DEVIATIONS = 4.5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text's shingle set is its distinct
    sequences of ``shingle_words`` words; a shorter text forms one shingle. A pair with similarity
    ``s`` shares no band with probability ``(1 - s ** rows) ** bands``: by default 6 in 100,000 at
    0.8, and 3 in 10 million at 0.85. A lower ``threshold`` needs fewer ``rows``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6

    def __post_init__(self):
        if min(self.shingle_words, self.rows, self.bands) < 1 or self.bands > MAX_BANDS:
            raise ValueError(f"sizes must be positive, with at most {MAX_BANDS} bands")
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    @property
    def min_agreement(self) -> float:
        """Minimum number of matching bins for a pair to qualify for exact verification."""
        std_dev = math.sqrt(self.bins * self.threshold * (1 - self.threshold))
        return self.bins * self.threshold - SCREEN_DEVIATIONS * std_dev

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's shingle count, 128-bit set fingerprint and signature (a byte per bin)."""
        return (
            batch.drop_columns("shingles") for batch in self.sketch_with_sets(batches)
        )

    def sketch_with_sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``sketch`` columns plus the full shingle set as ascending 64-bit hashes."""
        probe_ranks = np.random.default_rng(0).random(
            (self.bins, self.bins), np.float32
        )
        # Salt by bin so that a hash copied to many bins does not produce the same byte in each.
        salts = np.arange(self.bins, dtype=np.uint64) * GOLDEN_RATIO_64
        for batch in split_batches(batches):
            shingle_sets = list(self._hashed_sets(batch["text"]))
            min_hashes = (
                self._least_per_bin(hashes, probe_ranks) for hashes in shingle_sets
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "signature": [
                        mix_hashes(row + salts).astype("u1").tobytes()
                        for row in min_hashes
                    ],
                    "shingles": [hashes.tobytes() for hashes in shingle_sets],
                }
            )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Test two full, non-empty shingle sets against the threshold using exact arithmetic."""
        n_shared = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        numerator, denominator = self._exact_threshold
        return denominator * int(n_shared) >= numerator * int(
            len(left) + len(right) - n_shared
        )

    @cached_property
    def _exact_threshold(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct 64-bit shingle hashes in ascending order."""
        words = split_words(texts)
        distinct_words = words.distinct.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
        )[words.codes]
        for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            width = max(min(self.shingle_words, stop - start), 1)
            hashes = word_hashes[start : stop - width + 1]
            for offset in range(start + 1, start + width):
                hashes = mix_hashes(hashes) + word_hashes[offset : offset + len(hashes)]
            hashes = np.sort(mix_hashes(hashes))
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def _least_per_bin(self, hashes: np.ndarray, probe_ranks: np.ndarray) -> np.ndarray:
        if not len(hashes):
            return np.zeros(self.bins, np.uint64)
        bin_ids = (
            (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).view(np.int64)
        bounds = np.searchsorted(bin_ids, np.arange(self.bins + 1))
        min_indices = bounds[:-1]
        is_empty = bounds[1:] == bounds[:-1]
        if is_empty.any():
            source_bins = (probe_ranks[is_empty] + is_empty).argmin(axis=1)
            min_indices[is_empty] = min_indices[source_bins]
        return hashes[min_indices]
