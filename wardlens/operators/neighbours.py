"""Approximate nearest-neighbour search by Jaccard similarity, with a fixed cost per set.

For each of several hash functions, sets are sorted by a MinHash signature of their smallest item
hashes. Two sets share a minimum hash with probability equal to their similarity, so similar sets
sort close together. Exact similarity is computed between nearby sets in each sort order.

When few sets share a signature prefix, all of them are compared. When many do, the later hashes
determine the candidates, so neither frequent items nor duplicate sets cause task skew.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.frames import materialize
from wardlens.operators.joins import skew_aware_join

LEADING_ITEMS = 4


def find_nearest_sets(
    sets: DataFrame, k: int, orders: int = 32, reach: int = 64
) -> DataFrame:
    """Return up to ``k`` neighbours per set: ``id``, ``place``, ``partner``, exact ``similarity``.

    ``sets`` has a unique long ``id``, a long ``owner`` and an array of distinct long ``items``.
    Neighbours have a different owner and share at least one item. A closer neighbour is missed only
    if, in all ``orders`` sort orders, it is more than ``reach`` rows away or in another partition.
    """
    normalised = sets.select("id", "owner", F.sort_array("items").alias("items"))
    hashed = materialize(normalised.withColumn("kind", F.xxhash64("owner", "items")))
    # An owner's duplicate sets have the same neighbours, and only the first k can be in any top k.
    copy_no = F.row_number().over(Window.partitionBy("kind").orderBy("id"))
    candidates = hashed.withColumn("copy_no", copy_no).filter(F.col("copy_no") <= k)
    pairs = _compare_neighbours(_with_minhash_sort_keys(candidates, orders), k, reach)

    rank_window = Window.partitionBy("kind").orderBy(F.desc("similarity"), "partner")
    top_k = pairs.withColumn("place", F.dense_rank().over(rank_window)).filter(
        F.col("place") <= k
    )
    neighbours = skew_aware_join(hashed.select("kind", "id"), top_k.distinct(), "kind")
    return neighbours.select("id", "place", "partner", "similarity")


def _with_minhash_sort_keys(sets: DataFrame, orders: int) -> DataFrame:
    hashes = F.transform("items", lambda item: F.xxhash64("order_no", item))
    signature_cols = {f"item_{n}": F.get("hashes", n) for n in range(LEADING_ITEMS)}
    return (
        sets.withColumn("order_no", F.explode(F.sequence(F.lit(1), F.lit(orders))))
        .withColumn("hashes", F.sort_array(hashes))
        .withColumns({**signature_cols, "rest": F.xxhash64("hashes")})
        .orderBy(*signature_cols, "rest", F.xxhash64("order_no", "id"))
        .select("kind", "id", "owner", "items")
    )


def _compare_neighbours(sets: DataFrame, k: int, reach: int) -> DataFrame:
    """Find each set's top ``k`` matches in its block of ``reach`` rows and the two adjacent blocks.

    Helpers are nested so they are serialised with the task and executors do not need this package.
    """

    def iter_blocks(batches):
        remainder = []
        for batch in batches:
            rows = pa.concat_batches([*remainder, batch])
            aligned_end = len(rows) - len(rows) % reach
            yield from (
                rows[start : start + reach] for start in range(0, aligned_end, reach)
            )
            remainder = [rows[aligned_end:]] if aligned_end < len(rows) else []
        yield from remainder

    def iter_top_matches(rows, query):
        set_hashes, ids, owners = (
            rows[name].to_numpy() for name in ("kind", "id", "owner")
        )
        sizes = rows["items"].value_lengths().to_numpy()
        items, columns = np.unique(
            rows["items"].flatten().to_numpy(), return_inverse=True
        )
        multi_hot = np.zeros((len(rows), len(items)), np.float32)
        multi_hot[np.repeat(np.arange(len(rows)), sizes), columns] = 1
        overlap = (multi_hot[query] @ multi_hot.T).astype(float) * (
            owners[query, None] != owners
        )
        similarity = overlap / np.maximum(sizes[query, None] + sizes - overlap, 1)
        candidate_ids, first_indices = np.unique(ids, return_index=True)
        similarity = similarity[:, first_indices]
        row_indices = np.arange(len(overlap))
        for _ in range(k):
            best = similarity.argmax(axis=1)
            scores = similarity[row_indices, best]
            yield set_hashes[query][scores > 0], candidate_ids[best][
                scores > 0
            ], scores[scores > 0]
            similarity[row_indices, best] = 0

    def compare(batches):
        before, current = [], []
        for after in chain(([block] for block in iter_blocks(batches)), [[]]):
            if current:
                start = sum(map(len, before))
                rows = pa.concat_batches(before + current + after)
                matches = zip(
                    *iter_top_matches(rows, slice(start, start + len(current[0])))
                )
                columns = [np.concatenate(column) for column in matches]
                yield pa.record_batch(columns, ["kind", "partner", "similarity"])
            before, current = current, after

    return sets.mapInArrow(compare, "kind long, partner long, similarity double")
