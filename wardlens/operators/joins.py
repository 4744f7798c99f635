"""Join helpers that check sizes before broadcasting and fall back to salting hot keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DICTIONARY_BYTES = 32 << 20
MAX_DICTIONARY_ROWS = 200_000
MAX_PUSHDOWN_KEYS = 2_000
MAX_ORPHAN_KEYS = 200_000
MAX_HOT_KEYS = 10_000
ROWS_PER_LANE = 2_000

Key = str | Sequence[str]


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. It is huge if size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_under_broadcast_row_limit(df: DataFrame) -> bool:
    """Check whether a narrow DataFrame is small enough to broadcast, using a bounded count."""
    return df.limit(MAX_DICTIONARY_ROWS + 1).count() <= MAX_DICTIONARY_ROWS


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if a lookup table's estimated size, or else its row count, is small."""
    is_small = estimated_bytes(
        lookup
    ) <= MAX_DICTIONARY_BYTES or is_under_broadcast_row_limit(lookup)
    return F.broadcast(lookup) if is_small else lookup


def pushdown_join(
    facts: DataFrame, lookup: DataFrame, key: str, max_keys: int = MAX_PUSHDOWN_KEYS
) -> DataFrame:
    """Inner join to a lookup table that is unique by key and expected to be small.

    The keys are pushed down to the Parquet scan or database as an IN filter, and the join only runs
    if the lookup has other columns. Above ``max_keys``, this falls back to ``skew_aware_join``.
    """
    keys = [row[key] for row in lookup.select(key).take(max_keys + 1)]
    if len(keys) > max_keys:
        return skew_aware_join(facts, lookup, key)
    filtered = facts.filter(F.col(key).isin(sorted(keys)))
    return (
        filtered if lookup.columns == [key] else filtered.join(F.broadcast(lookup), key)
    )


def skew_aware_join(
    facts: DataFrame,
    parents: DataFrame,
    key: Key,
    how: str = "inner",
    origin: DataFrame | None = None,
    sizes: DataFrame | Callable[[], DataFrame] | None = None,
    hash_parents: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a parent table that scales with it.

    Use a plain join if either side is under the session's broadcast threshold, or for streams,
    which cannot be counted up front and rely on Spark's adaptive skew join. Otherwise use
    ``salted_join``. A callable ``sizes`` is evaluated only in that case.
    """
    if facts.isStreaming or _is_any_broadcastable(
        facts if origin is None else origin, parents
    ):
        return facts.join(parents, key, how)
    sizes = sizes() if callable(sizes) else sizes
    return salted_join(
        facts, parents, key, how, origin, ROWS_PER_LANE, sizes, hash_parents
    )


def heavy_keys(df: DataFrame, key: str) -> DataFrame:
    """Eagerly compute row counts for a table's hot keys, for reuse as ``sizes`` across joins."""
    hot_keys = _get_hot_keys(df.groupBy(key).count(), [key], ROWS_PER_LANE)
    return _create_df_like(hot_keys, hot_keys.toArrow())


def matching(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left semi join, broadcasting the right keys to avoid a shuffle if their count is small."""
    right_keys = right.select(*keys).distinct()
    build_side = (
        F.broadcast(right_keys)
        if is_under_broadcast_row_limit(right_keys)
        else right_keys
    )
    return left.join(build_side, list(keys), "left_semi")


def flag_matched_keys(
    facts: DataFrame,
    parents: DataFrame,
    key: str,
    flag_col: str,
    salt_cols: Sequence[str],
    max_orphans: int = MAX_ORPHAN_KEYS,
) -> DataFrame:
    """Flag whether each fact's (non-null) key exists among the parent table's unique keys.

    When both sides are large, there are usually few orphan keys. If there are at most
    ``max_orphans``, they are broadcast and the facts are not shuffled. Otherwise hot keys are
    salted by ``salt_cols``, which must include the key.
    """
    keys = parents.select(key)
    marker = F.lit(True).alias(flag_col)
    if not facts.isStreaming and not _is_any_broadcastable(facts, keys):
        orphans = facts.select(key).distinct().join(keys, key, "left_anti")
        if len(collected := orphans.limit(max_orphans + 1).toArrow()) <= max_orphans:
            orphan_keys = _create_df_like(orphans, collected).select(key, marker)
            joined = facts.join(F.broadcast(orphan_keys), key, "left")
            return joined.withColumn(flag_col, F.col(flag_col).isNull())
    joined = skew_aware_join(
        facts, keys.select(key, marker), key, "left", facts.select(*salt_cols)
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def salted_join(
    facts: DataFrame,
    parents: DataFrame,
    key: Key,
    how: str = "inner",
    origin: DataFrame | None = None,
    rows_per_lane: int = ROWS_PER_LANE,
    sizes: DataFrame | None = None,
    hash_parents: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, splitting each hot key into salt buckets (lanes).

    A first pass counts rows per key. Hot keys get buckets in proportion to their row counts, and
    their parent rows are replicated once per bucket. Every other key gets one bucket, and is either
    small or holds less than 1/``MAX_HOT_KEYS`` of the facts. The salt is a hash of the row, so it
    is deterministic across retries. Exact duplicates therefore share a bucket, which Spark's
    adaptive skew join can always split.

    If ``facts`` is expensive to compute, pass the key and an id from its source table as
    ``origin``. Keys are then counted there, and the salt is derived from the id. Pass a precomputed
    ``count`` per key as ``sizes`` to skip the first pass.

    ``hash_parents`` requests a shuffle hash join: each task holds its parent partition in memory
    and the facts are not sorted. This suits a narrow parent table that is unique by key and much
    smaller than the fact table.
    """
    origin = facts if origin is None else origin
    max_salts = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_salts = F.least(F.ceil(F.col("count") / rows_per_lane), F.lit(max_salts))
    keys = [key] if isinstance(key, str) else list(key)
    sizes = origin.groupBy(keys).count() if sizes is None else sizes
    hot_keys = F.broadcast(
        _get_hot_keys(sizes, keys, rows_per_lane).select(
            *keys, required_salts.alias("_lanes")
        )
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*origin.columns), num_salts).alias("_lane")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_lane")
    salted_facts = facts.join(hot_keys, keys, "left").select(*facts.columns, row_salt)
    replicated_parents = parents.join(hot_keys, keys, "left").select(
        *parents.columns, all_salts
    )
    if hash_parents:
        replicated_parents = replicated_parents.hint("shuffle_hash")
    return salted_facts.join(replicated_parents, [*keys, "_lane"], how).drop("_lane")


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join using null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def _get_hot_keys(sizes: DataFrame, keys: list[str], cutoff: int) -> DataFrame:
    return (
        sizes.filter(F.col("count") > cutoff)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _create_df_like(template: DataFrame, table: pa.Table) -> DataFrame:
    return template.sparkSession.createDataFrame(table, template.schema)


def _is_any_broadcastable(*dfs: DataFrame) -> bool:
    threshold = dfs[0].sparkSession._jconf.autoBroadcastJoinThreshold()
    return any(estimated_bytes(df) <= threshold for df in dfs)
