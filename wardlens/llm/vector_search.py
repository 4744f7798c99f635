"""Exact nearest neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hash-partitioned by ID into blocks of bounded size, and each pair of
blocks is cogrouped. Within a group, tiled int8 products estimate all scores with a proven bound on
the quantisation error. Only pairs whose upper bound reaches a query's current k-th best score are
rescored in double precision and considered for its top-k heap. No true neighbour is ever pruned, so
recall is 1, at a cost of O(queries * candidates).
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
TILE_QUERIES, TILE_CANDIDATES = 256, 4_096
RESCORED_VALUES = 1 << 21

# Estimated size of a neighbour (heap entry and result), and row overhead excluding vector values.
NEIGHBOUR_BYTES, ROW_BYTES = 64, 32

# Up to this dimension, sums of int8 products stay below 2**24 and are therefore exact in float32,
# which has fast matrix multiplication kernels that integer types lack.
MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2

# Tolerance for rounding error in the bounds themselves, relative to the product of the two norms.
ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scales * codes``, with their original and residual L2 norms."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    scales = max_abs / 127
    codes = np.rint(scaled).astype(np.int8)
    norms, errors = (
        np.linalg.norm(matrix, axis=1) for matrix in (scaled, scaled - codes)
    )
    return QuantisedVectors(
        codes, scales, scales * norms, scales * (errors + ROUNDING_TOLERANCE * norms)
    )


def score_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper Cauchy-Schwarz bounds for a tile of inner products."""
    dtype = (
        np.float32 if queries.codes.shape[1] <= MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * np.outer(queries.scales, candidates.scales)
    max_error = np.column_stack([queries.lengths, queries.errors]) @ np.vstack(
        [candidates.errors, candidates.lengths + candidates.errors]
    )
    return estimates - max_error, estimates + max_error


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_self: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. The score is the inner product of the
    original vectors, summed from left to right in double precision. Ranks start at 1 and ties go to
    the smaller ``vec_id``. Rows are dropped if the ID is null or the vector is null, empty, all
    zeros, or contains a null or non-finite value. Vectors of different dimensions are never
    compared. Duplicate IDs are returned once, with their best score.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = _count_blocks(
        queries, block_bytes, ROW_BYTES + k * NEIGHBOUR_BYTES
    )
    n_candidate_blocks = _count_blocks(candidates, block_bytes, ROW_BYTES)

    def search(query_block, candidate_block):
        neighbours = list(_search_block(query_block, candidate_block, k, exclude_self))
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.table(list(zip(*neighbours)) or [[], [], []], schema=schema)

    left = _assign_and_replicate_blocks(
        queries, "row", n_query_blocks, "column", n_candidate_blocks
    )
    right = _assign_and_replicate_blocks(
        candidates, "column", n_candidate_blocks, "row", n_query_blocks
    )
    block_pairs = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        block_pairs.applyInArrow(search, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    any_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & all_finite & any_nonzero)
    return valid_df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )


def _count_blocks(df: DataFrame, block_bytes: int, overhead_bytes: int) -> int:
    total_bytes = df.agg(
        F.sum(F.size("vector").cast("long") * 8 + overhead_bytes)
    ).first()[0]
    return 1 + (total_bytes or 0) // block_bytes


def _assign_and_replicate_blocks(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row into a block and replicate it for every block on the other side of the join."""
    assigned_df = df.withColumn(
        block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    )
    return assigned_df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield the top ``k`` (query ID, candidate ID, score) tuples per query ID in a block pair."""
    heaps: dict[int, list[tuple[float, int]]] = {}
    for dim in pc.unique(pc.list_value_length(queries["vector"])).to_pylist():
        query_ids, query_vectors = _deduplicate_vectors(queries, dim, queries.num_rows)
        # Only the k smallest IDs of identical vectors can rank; keep one extra for a self-match.
        ids, vectors = _deduplicate_vectors(candidates, dim, k + 1)
        tiles = [
            (tile_slice, quantise(vectors[tile_slice]))
            for tile_slice in _chunk_slices(len(ids), TILE_CANDIDATES)
        ]
        # The top k rows may have fewer than k distinct IDs, so add the number of duplicates.
        effective_k = k + len(ids) - len(np.unique(ids))
        for batch_slice in _chunk_slices(len(query_ids), TILE_QUERIES):
            batch_ids, batch_vectors = (
                query_ids[batch_slice],
                query_vectors[batch_slice],
            )
            batch_heaps = [
                heaps.setdefault(query_id, []) for query_id in batch_ids.tolist()
            ]
            quantised_batch = quantise(batch_vectors)
            for tile_slice, tile in tiles:
                thresholds = np.array(
                    [h[0][0] if len(h) == k else -np.inf for h in batch_heaps]
                )
                excluded = (batch_ids[:, None] == ids[tile_slice]) & exclude_self
                rows, columns = _prune_candidates(
                    *score_bounds(quantised_batch, tile),
                    excluded,
                    thresholds,
                    effective_k,
                )
                scores = _inner_products(
                    batch_vectors, rows, vectors[tile_slice], columns
                )
                scored_pairs = zip(
                    rows.tolist(), scores.tolist(), ids[tile_slice][columns].tolist()
                )
                for row, score, candidate_id in scored_pairs:
                    _push_top_k(batch_heaps[row], (score, -candidate_id), k)
    for query_id, heap in heaps.items():
        yield from ((query_id, -negated_id, score) for score, negated_id in heap)


def _deduplicate_vectors(
    block: pa.Table, dim: int, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return IDs and vectors of size ``dim``, keeping the ``max_copies`` smallest IDs per vector."""
    rows = block.filter(pc.equal(pc.list_value_length(block["vector"]), dim))
    ids = rows["id"].to_numpy()
    vectors = (
        pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64).reshape(-1, dim)
    )
    _, group_ids = np.unique(vectors.view(f"V{8 * dim}").ravel(), return_inverse=True)
    pairs, indices = np.unique(
        np.column_stack([group_ids, ids]), axis=0, return_index=True
    )
    indices = indices[
        np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0]) < max_copies
    ]
    return ids[indices], vectors[indices]


def _chunk_slices(size: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, size, chunk_size)]


def _prune_candidates(
    lower: np.ndarray,
    upper: np.ndarray,
    excluded: np.ndarray,
    thresholds: np.ndarray,
    effective_k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of non-excluded pairs that could still reach the top k.

    A pair is pruned if its upper bound is below the query's heap threshold or below the lower
    bounds of ``effective_k`` other candidates in the tile.
    """
    if lower.shape[1] >= effective_k:
        lower[excluded | np.isnan(lower)] = -np.inf
        thresholds = np.maximum(
            thresholds, np.partition(lower, -effective_k, axis=1)[:, -effective_k]
        )
    return np.nonzero(~(excluded | (upper < thresholds[:, None])))


def _inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products in a fixed summation order so identical vectors always tie exactly."""
    scores = np.empty(len(left_indices))
    for chunk in _chunk_slices(len(left_indices), 1 + RESCORED_VALUES // left.shape[1]):
        scores[chunk] = np.cumsum(
            left[left_indices[chunk]] * right[right_indices[chunk]], axis=1
        )[:, -1]
    return scores


def _push_top_k(
    heap: list[tuple[float, int]], entry: tuple[float, int], k: int
) -> None:
    """Push a (score, negated ID) entry, keeping the ``k`` largest entries with distinct IDs."""
    if len(heap) == k and entry <= heap[0]:
        return
    for index, existing in enumerate(heap):
        if existing[1] == entry[1]:
            heap[index] = max(existing, entry)
            heapq.heapify(heap)
            return
    (heapq.heappush if len(heap) < k else heapq.heapreplace)(heap, entry)
