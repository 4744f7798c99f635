"""Bloom filter pruning of rows whose keys cannot match another row's, applied before a shuffle.

When matches are rare, shuffling a short hash of each key is enough to find them. The matching hashes
populate a Bloom filter, which is broadcast and has a bounded size. It has no false negatives, but
its false positive rate grows as it fills, so an exact join or aggregation must follow.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import null_as_false
from wardlens.operators.frames import cached, estimate_num_partitions
from wardlens.operators.joins import is_under_broadcast_row_limit

# Each key hash selects one of the filter's 64-bit words and BITS_PER_KEY bit positions within it.
FILTER_WORDS = 1 << 20
BITS_PER_KEY = 3


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into (definitely unique, possibly duplicated). Nulls compare as equal."""
    hashes = rows.select(_hash_keys(keys).alias("_digest")).repartition(
        estimate_num_partitions(rows), "_digest"
    )
    duplicate_hashes = hashes.groupBy("_digest").count().filter("count > 1")
    return _split_by_bloom_filter(rows, keys, _build_bloom_filter(duplicate_hashes))


def filter_possible_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys may occur in ``others``. Key types must match on both sides."""
    return _split_by_bloom_filter(
        rows,
        keys,
        _build_bloom_filter(others.select(_hash_keys(keys).alias("_digest"))),
    )[1]


@contextmanager
def prefilter_by_shared_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield both DataFrames filtered to keys that may occur in both, for use within the block.

    Key types must match on both sides. If ``others`` is small enough to broadcast, there is no
    shuffle to reduce and both are yielded unfiltered.
    """
    if is_under_broadcast_row_limit(others):
        yield rows, others
        return
    key_hash = _hash_keys(keys).alias("_digest")
    hashes = rows.select(key_hash, F.lit(0).alias("_side")).union(
        others.select(key_hash, F.lit(1))
    )
    bloom_filter = _build_bloom_filter(
        hashes.repartition(estimate_num_partitions(hashes), "_digest")
        .groupBy("_digest")
        .agg((F.min("_side") < F.max("_side")).alias("_shared"))
        .filter("_shared")
    )
    with cached(bloom_filter):
        yield _split_by_bloom_filter(rows, keys, bloom_filter)[
            1
        ], _split_by_bloom_filter(others, keys, bloom_filter)[1]


def _build_bloom_filter(hashes: DataFrame) -> DataFrame:
    key_hash = F.col("_digest")
    return hashes.groupBy(_word_index(key_hash).alias("_word")).agg(
        F.bit_or(_bit_mask(key_hash)).alias("_bits")
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by Bloom filter membership into (definitely absent, possibly present)."""
    key_hash = F.col("_digest")
    joined = rows.withColumn("_digest", _hash_keys(keys)).join(
        F.broadcast(bloom_filter), _word_index(key_hash) == F.col("_word"), "left"
    )
    may_match = null_as_false(
        F.col("_bits").bitwiseOR(_bit_mask(key_hash)) == F.col("_bits")
    )
    return tuple(
        joined.filter(condition).select(rows.columns)
        for condition in (~may_match, may_match)
    )


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_WORDS << (6 * BITS_PER_KEY)))


def _word_index(key_hash: Column) -> Column:
    return F.shiftright(key_hash, 6 * BITS_PER_KEY)


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
