"""Utilities for splitting a task's texts into words and character n-grams with bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
WINDOW_CHARACTERS = 1 << 16
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit("")).alias("text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``SLICE_BYTES``, unless the session already sets a limit.

    The default limit is 16x larger. An executor holds several off-heap copies of each batch and
    retains those buffers for later stages.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of at most ``size`` bytes of ``text``, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts, counts = np.unique(
            (np.cumsum(lengths) - lengths) // size,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
    # Spark reuses Python workers, so an idle one would otherwise hold peak memory in later stages.
    pa.default_memory_pool().release_unused()


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, lower: bool = True) -> TokenisedTexts:
    """Split texts on ASCII whitespace, lowercasing A-Z first by default."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    offsets = parts.offsets.to_numpy().astype(np.int64)
    word_offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = (flat if is_word.all() else flat.filter(is_word)).dictionary_encode()
    return TokenisedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment delimited by ``offsets``, which must span all values. Empty ones sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


class TextWindow(NamedTuple):
    """A window of characters in which text ``first + i`` spans ``bounds[i]:bounds[i + 1]``.

    ``codes`` includes lookahead past ``bounds[-1]`` to complete n-grams that start in the window.
    ``room`` is the number of characters remaining from each position to the end of its text.
    """

    first: int
    bounds: np.ndarray
    codes: np.ndarray
    room: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the text index for each position."""
        return np.repeat(
            self.first + np.arange(len(self.bounds) - 1), np.diff(self.bounds)
        )

    def ngrams(self, orders: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each order with its n-gram hash per position, valid where ``room >= order``."""
        size = len(self.room)
        codes = self.codes.astype(np.uint64)
        hashes = np.full(size, GOLDEN_RATIO_64)
        for order in range(1, max(orders) + 1):
            hashes = (hashes ^ codes[order - 1 : order - 1 + size]) * GOLDEN_RATIO_64
            if order in orders:
                yield order, hashes


def iter_text_windows(
    texts: pa.Array, max_order: int, size: int = WINDOW_CHARACTERS
) -> Iterator[TextWindow]:
    """Yield windows over the lowercased, space-padded texts for n-grams up to ``max_order``.

    Windows are fixed-size, so short texts share one and a very long text needs no extra memory.
    """
    first_row = 0
    for chunk in split_batches([pa.record_batch([texts], ["text"])]):
        padded = [f" {text.lower()} " for text in chunk["text"].to_pylist()]
        offsets = np.cumsum([0, *map(len, padded)])
        joined = "".join(padded) + " " * max_order
        for start in range(0, offsets[-1], size):
            stop = min(start + size, offsets[-1])
            low = np.searchsorted(offsets, start, "right") - 1
            high = np.searchsorted(offsets, stop)
            bounds = np.clip(offsets[low : high + 1], start, stop) - start
            codes = np.frombuffer(
                joined[start : stop + max_order].encode("utf-32-le"), np.uint32
            )
            remaining = np.repeat(
                offsets[low + 1 : high + 1], np.diff(bounds)
            ) - np.arange(start, stop)
            yield TextWindow(first_row + low, bounds, codes, remaining)
        first_row += chunk.num_rows


class CharacterMap:
    """A lazily populated lookup table that maps arrays of code points to small integers."""

    def __init__(self, function):
        self._function = function
        self._table = np.full(0x110000, -1, np.int32)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        values = self._table[codes]
        if values.min(initial=0) >= 0:
            return values
        for code in np.unique(codes[values < 0]):
            self._table[code] = self._function(chr(code))
        return self._table[codes]
