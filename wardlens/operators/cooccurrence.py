"""Counts of ordered item pairs within groups, without materializing a row per pair and group.

The counts are the product of the sparse group-by-item matrix with itself. Each task multiplies
blocks of its own groups, one output row at a time, and emits only per-block partial aggregates.

A pair that occurs in n groups still occurs after any n - 1 groups are excluded. The widest groups,
such as a placeholder id with every item, are therefore isolated from the multiplication: candidate
pairs from the other groups are joined against them instead.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.frames import materialize, get_largest_array_keys

MEMBERS_PER_BLOCK = 2_000_000
CELLS_PER_BATCH = 200_000

# Groups with more items than this are considered wide. Each isolated group costs two joins.
WIDE_GROUP_THRESHOLD = 500
MAX_ISOLATED_GROUPS = 4


def count_cooccurrences(
    sets: DataFrame,
    group: str,
    items: str,
    min_groups: int = 1,
    wide: int = WIDE_GROUP_THRESHOLD,
) -> DataFrame:
    """Count groups per (``low``, ``high``) item pair, keeping pairs in at least ``min_groups``.

    ``sets`` has one row per group, with a sorted array of distinct items, and is read twice. Plain
    counts need no matrix: built-in functions aggregate the pairs as they are generated.
    """
    isolated_ids = get_largest_array_keys(
        sets, group, items, wide, min(max(min_groups - 1, 0), MAX_ISOLATED_GROUPS)
    )
    pairs = (
        sets.filter(~F.col(group).isin(isolated_ids))
        .select(items, F.posexplode(items).alias("at", "low"))
        .select(
            "low",
            F.explode(F.slice(items, F.col("at") + 2, F.size(items))).alias("high"),
        )
        .groupBy("low", "high")
        .agg(F.count("*").alias("groups"))
    )
    for group_id in isolated_ids:
        group_items = sets.filter(F.col(group) == group_id).select(
            F.explode(items), F.lit(1)
        )
        pairs = (
            pairs.join(group_items.toDF("low", "has_low"), "low", "left")
            .join(group_items.toDF("high", "has_high"), "high", "left")
            .selectExpr(
                "low", "high", "groups + zeroifnull(has_low * has_high) AS groups"
            )
        )
    return pairs.filter(F.col("groups") >= min_groups)


def count_ordered_pairs(
    members: DataFrame,
    group: str,
    item: str,
    position: str,
    min_groups: int = 1,
    wide: int = WIDE_GROUP_THRESHOLD,
    block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Count strictly ordered (``earlier``, ``later``) item pairs in at least ``min_groups`` groups.

    ``groups`` counts those groups, ``distance`` sums their differences in position, and
    ``reverse_groups`` counts the groups with the opposite order. Items and positions are longs, and
    an item has one position per group, so the item dictionary bounds the size of a group. Using the
    item as its own position counts unordered co-occurrence.
    """
    if min_groups < 1:
        raise ValueError("a pair must be required to occur at least once")
    member = F.struct(F.col(position).alias("position"), F.col(item).alias("item"))
    groups = materialize(
        members.groupBy(group).agg(F.sort_array(F.collect_set(member)).alias("members"))
    )
    isolated_ids = get_largest_array_keys(
        groups, group, "members", wide, min(min_groups - 1, MAX_ISOLATED_GROUPS)
    )

    # Aggregate both directions into one row: "up" has the lower item first, "down" the higher.
    is_ascending = F.col("earlier") < F.col("later")
    pairs = (
        _multiply_blocks(
            groups.filter(~F.col(group).isin(isolated_ids)).select("members"), block
        )
        .groupBy(
            F.least("earlier", "later").alias("low"),
            F.greatest("earlier", "later").alias("high"),
        )
        .agg(
            *(
                F.sum(F.when(condition, F.col(metric)).otherwise(0)).alias(
                    f"{direction}_{metric}"
                )
                for direction, condition in {
                    "up": is_ascending,
                    "down": ~is_ascending,
                }.items()
                for metric in ("groups", "distance")
            )
        )
    )
    for group_id in isolated_ids:
        group_members = groups.filter(F.col(group) == group_id).select(
            F.inline("members")
        )
        pairs = _increment_pair_counts(pairs, group_members)
    unpivot_expr = """stack(2,
        low, high, up_groups, up_distance, down_groups,
        high, low, down_groups, down_distance, up_groups
    ) AS (earlier, later, groups, distance, reverse_groups)"""
    return pairs.selectExpr(unpivot_expr).filter(F.col("groups") >= min_groups)


def _increment_pair_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add one group's counts and distances to the pairs whose items are both in that group."""
    position_diff = F.col("high_at") - F.col("low_at")
    totals = {}
    for order, distance in {"up": position_diff, "down": -position_diff}.items():
        totals[f"{order}_groups"] = F.col(f"{order}_groups") + F.when(
            distance > 0, 1
        ).otherwise(0)
        totals[f"{order}_distance"] = F.col(f"{order}_distance") + F.greatest(
            distance, F.lit(0)
        )
    return (
        pairs.join(members.toDF("low_at", "low"), "low", "left")
        .join(members.toDF("high_at", "high"), "high", "left")
        .withColumns(totals)
        .drop("low_at", "high_at")
    )


def _multiply_blocks(groups: DataFrame, block: int) -> DataFrame:
    """Return the non-zero cells of each block's product, given one sorted member list per row.

    Helpers are nested so they are serialised with the task and executors do not need this package.
    """

    def iter_blocks(batches):
        pending, num_members = [], 0
        for batch in batches:
            pending.append(batch.column(0))
            num_members += len(pending[-1].flatten())
            if num_members >= block:
                yield pa.concat_arrays(pending)
                pending, num_members = [], 0
        if num_members:
            yield pa.concat_arrays(pending)

    def iter_product_rows(member_lists):
        # A member's successors run from the next higher position to the end of its group.
        positions, items = (
            field.to_numpy() for field in member_lists.flatten().flatten()
        )
        sizes = member_lists.value_lengths().to_numpy()
        ends = np.repeat(np.cumsum(sizes), sizes)
        last_of_tie = np.append((np.diff(positions) != 0) | (np.diff(ends) != 0), True)
        starts = (np.flatnonzero(last_of_tie) + 1)[np.cumsum(last_of_tie) - last_of_tie]

        by_item = np.argsort(items, kind="stable")
        for idx in np.split(by_item, np.flatnonzero(np.diff(items[by_item])) + 1):
            lengths = ends[idx] - starts[idx]
            later = np.repeat(ends[idx] - np.cumsum(lengths), lengths) + np.arange(
                lengths.sum()
            )
            ids, inverse, counts = np.unique(
                items[later], return_inverse=True, return_counts=True
            )
            distances = np.bincount(
                inverse, positions[later] - np.repeat(positions[idx], lengths)
            )
            yield np.full(len(ids), items[idx[0]]), ids, counts, distances.astype(float)

    def to_record_batch(rows):
        columns = [np.concatenate(column) for column in zip(*rows)]
        return pa.record_batch(
            columns, names=["earlier", "later", "groups", "distance"]
        )

    def multiply(batches):
        pending, num_cells = [], 0
        for member_lists in iter_blocks(batches):
            for row in iter_product_rows(member_lists):
                pending.append(row)
                num_cells += len(row[0])
                if num_cells >= CELLS_PER_BATCH:
                    yield to_record_batch(pending)
                    pending, num_cells = [], 0
        if num_cells:
            yield to_record_batch(pending)

    return groups.mapInArrow(
        multiply, "earlier long, later long, groups long, distance double"
    )
