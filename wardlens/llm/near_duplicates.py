"""Group near-duplicate documents using MinHash LSH buckets and star-shaped candidate graphs.

1. Sketch every text in one pass. Deduplicate identical shingle sets, keeping the smallest ID.
2. Hash each signature band to a bucket. Every member gets one edge to the bucket's smallest ID (its
   centre), so the number of comparisons is linear in the bucket size.
3. Verify edges against the full shingle sets, and compute connected components on the cluster.
4. A star graph misses pairs that are similar to each other but not to the centre. If a bucket still
   spans several components, each *unmatched* member (one outside the largest component) gets its
   own candidate edges to the members that pass the signature and size filters.

Large buckets are hash-partitioned into *tiles* of bounded weight, with the centre replicated to
each. Unmatched members are first compared within their own tile, which resolves most of them, and
only the rest are compared against all tiles. Shingle sets are shuffled once per tile rather than
once per edge, and only for documents that share a bucket.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import map_groups, semi_join_ids, anti_join_ids
from wardlens.llm.minhash import MAX_BANDS, SKETCH_SCHEMA, MinHash
from wardlens.llm.texts import sanitise_text
from wardlens.operators.components import compute_star_edges
from wardlens.operators.frames import materialize
from wardlens.operators.joins import skew_aware_join

# A document's weight is 1, plus 1 per SHINGLES_PER_WEIGHT shingles, so a tile holds at most about
# 8 MB of shingle sets.
MAX_TILE_WEIGHT = 1_000
SHINGLES_PER_WEIGHT = 1_000


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_weight: int = MAX_TILE_WEIGHT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the connected component, and that document is kept. Rows
    with a null ID, a null text or no words are never matched. Rows that share an ID count as one
    document. ``tile_weight`` limits task memory and does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text())
    sketches = materialize(texts.mapInArrow(minhash.sketch, SKETCH_SCHEMA))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    by_fingerprint = valid_sketches.groupBy("fingerprint", "signature", "n_shingles")
    representatives = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("centre"), F.count("*").alias("count"))
    )
    exact_duplicates = _join_non_singleton_groups(
        valid_sketches.select("fingerprint", "doc_id"),
        representatives,
        "fingerprint",
        "centre",
    )

    banded = representatives.select(
        F.explode(_buckets(minhash)).alias("bucket"),
        F.col("centre").alias("doc_id"),
        "n_shingles",
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"),
        F.count("*").alias("count"),
        F.ceil(F.sum(_row_weight()) / tile_weight).alias("tiles"),
    )
    buckets = materialize(bucket_stats.filter("count > 1"))
    members = materialize(
        _join_non_singleton_groups(
            banded.drop("n_shingles"), buckets, "bucket", "centre", "tiles"
        )
    )
    candidates = semi_join_ids(texts, members.select("doc_id").distinct()).mapInArrow(
        minhash.sketch_with_sets, f"{SKETCH_SCHEMA}, shingles binary"
    )
    candidates = materialize(candidates)

    edges = _verify_edges(_build_centre_edges(members), candidates, minhash)
    roots = compute_star_edges(edges.union(exact_duplicates.drop("fingerprint")))
    for all_tiles in (False, True):
        labelled_sketches = _with_component(
            candidates.select("doc_id", "n_shingles", "signature"), roots
        )
        labelled_members = members.drop("centre").join(
            labelled_sketches.distinct(), "doc_id"
        )
        unresolved_buckets = materialize(
            _find_unresolved_buckets(labelled_members, tile_weight)
        )
        max_tiles = unresolved_buckets.agg(F.max("tiles")).first()[0]
        if max_tiles:
            unresolved_members = _join_non_singleton_groups(
                labelled_members, unresolved_buckets, "bucket", "largest", "stray_tiles"
            )
            edges = _verify_edges(
                _build_unmatched_edges(unresolved_members, minhash, all_tiles),
                candidates,
                minhash,
            )
            roots = compute_star_edges(edges.union(roots))
        if not max_tiles or max_tiles == 1:
            break
        members = members.filter("tiles > 1")

    grouped = _with_component(sketches.select("doc_id", "n_shingles"), roots)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unmodified row per group, with the smallest ID. All rows with a null ID are kept."""
    groups = group_near_duplicates(docs, minhash).filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = anti_join_ids(docs, duplicate_ids.select("doc_id"))
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_ids.count():
        return unique_docs
    return unique_docs.union(
        semi_join_ids(docs, repeated_ids).dropDuplicates(["doc_id"])
    )


def _buckets(minhash: MinHash) -> Column:
    """Hash each signature band to a bucket key, with the band index in the lowest bits."""
    keys = (
        f"(xxhash64(substr(signature, {1 + band * minhash.rows}, {minhash.rows})) & -{MAX_BANDS})"
        f" + {band}"
        for band in range(minhash.bands)
    )
    return F.expr(f"array({', '.join(keys)})")


def _row_weight() -> Column:
    return F.expr(f"1 + n_shingles div {SHINGLES_PER_WEIGHT}")


def _assign_tile(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), tile_count_col)


def _all_tile_ids(tile_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(tile_count_col) - 1)


def _join_non_singleton_groups(
    df: DataFrame, groups: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Join group ``columns`` onto ``df``, dropping singleton groups. Hot keys are salted."""
    non_singletons = groups.filter("count > 1")
    return skew_aware_join(
        df,
        non_singletons.select(key, *columns),
        key,
        sizes=non_singletons.select(key, "count"),
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "parent"), "doc_id", "left")
    return joined.select(
        *df.columns, F.coalesce("parent", "doc_id").alias("component_id")
    )


def _build_centre_edges(members: DataFrame) -> DataFrame:
    """Build one edge per (member, centre) pair, regardless of how many buckets they share."""
    is_centre = F.col("doc_id") == F.col("centre")
    tile_ids = F.when(is_centre, _all_tile_ids("tiles")).otherwise(
        F.array(_assign_tile("tiles"))
    )
    return (
        members.repartition("doc_id")
        .groupBy("doc_id", "centre")
        .agg(F.max("tiles").alias("tiles"))
        .withColumn("tile_no", F.explode(tile_ids))
        .selectExpr(
            "xxhash64(centre, tile_no) AS tile",
            "doc_id",
            "doc_id AS component_id",
            "array_remove(array(centre), doc_id) AS partners",
        )
    )


def _find_unresolved_buckets(members: DataFrame, tile_weight: int) -> DataFrame:
    """Return multi-component buckets with their largest component and a tile count for the rest."""
    return (
        members.groupBy("bucket", "tiles", "component_id")
        .agg(F.sum(_row_weight()).alias("weight"))
        .groupBy("bucket", "tiles")
        .agg(
            F.max_by("component_id", "weight").alias("largest"),
            F.sum("weight").alias("count"),
            F.ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias(
                "stray_tiles"
            ),
        )
        .filter("stray_tiles > 0")
    )


def _build_unmatched_edges(
    members: DataFrame, minhash: MinHash, all_tiles: bool
) -> DataFrame:
    """Build candidate edges for each unmatched member, within its own tile or across all tiles."""
    members = members.withColumn("is_stray", F.col("component_id") != F.col("largest"))
    if all_tiles:
        # Block cross join: hash unmatched members into grid rows and all members into grid columns,
        # with one tile per (row, column) pair.
        def build_assignment(row: Column, column: Column, is_probe: bool) -> Column:
            tile = F.xxhash64("bucket", row, column).alias("tile")
            return F.struct(
                tile,
                F.lit(is_probe).alias("asks"),
                F.lit(not is_probe).alias("answers"),
            )

        target_tiles = F.transform(
            _all_tile_ids("stray_tiles"),
            lambda row: build_assignment(row, _assign_tile("tiles"), False),
        )
        probe_tiles = F.transform(
            _all_tile_ids("tiles"),
            lambda column: build_assignment(_assign_tile("stray_tiles"), column, True),
        )
        assignments = F.when(
            F.col("is_stray"), F.concat(target_tiles, probe_tiles)
        ).otherwise(target_tiles)
        tiled_members = members.select("*", F.inline(assignments))
    else:
        tile = F.xxhash64("bucket", _assign_tile("tiles"))
        tiled_members = members.withColumns(
            dict(tile=tile, asks=F.col("is_stray"), answers=F.lit(True))
        )
    return map_groups(
        tiled_members.drop("tiles", "stray_tiles", "largest"),
        "tile",
        lambda tile: _generate_candidate_edges(tile, minhash),
        "tile long, doc_id long, component_id long, partners array<long>",
    )


def _generate_candidate_edges(
    tile: dict[str, np.ndarray], minhash: MinHash
) -> Iterator[tuple]:
    """Yield a row per endpoint of the edges from probes (``asks``) to targets (``answers``).

    Each edge is emitted once: in the first band its endpoints share and, if both are unmatched,
    from the one with the larger ID.
    """
    doc_ids = tile["doc_id"]
    component_ids = tile["component_id"]
    sizes = tile["n_shingles"]
    signatures = np.frombuffer(b"".join(tile["signature"]), np.uint8).reshape(
        len(doc_ids), -1
    )
    neighbours = {}
    is_endpoint = np.zeros(len(doc_ids), bool)
    for probe in np.flatnonzero(tile["asks"]):
        is_eligible = tile["answers"] & (component_ids != component_ids[probe])
        is_eligible &= ~tile["is_stray"] | (doc_ids < doc_ids[probe])
        is_eligible &= (
            np.minimum(sizes / sizes[probe], sizes[probe] / sizes) >= minhash.threshold
        )
        targets = np.flatnonzero(is_eligible)
        bin_matches = signatures[targets] == signatures[probe]
        agreement = bin_matches.sum(axis=1)
        candidates = np.flatnonzero(agreement >= minhash.min_agreement)
        if len(candidates):
            band_matches = (
                bin_matches[candidates]
                .reshape(-1, minhash.bands, minhash.rows)
                .all(axis=2)
            )
            candidates = candidates[
                band_matches.argmax(axis=1) == tile["bucket"][probe] % MAX_BANDS
            ]
        if len(candidates):
            ranked_targets = targets[candidates[np.argsort(-agreement[candidates])]]
            neighbours[probe] = doc_ids[ranked_targets]
            is_endpoint[probe] = is_endpoint[ranked_targets] = True
    for endpoint in np.flatnonzero(is_endpoint):
        yield tile["tile"][endpoint], doc_ids[endpoint], component_ids[
            endpoint
        ], neighbours.get(endpoint, [])


def _verify_edges(
    candidate_edges: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify each tile's edges on the full shingle sets, returning those that merge components."""

    def verify_tile(tile):
        doc_ids = tile["doc_id"].tolist()
        shingle_sets = {
            i: np.frombuffer(shingles, np.uint64)
            for i, shingles in zip(doc_ids, tile["shingles"])
        }
        component_by_doc = dict(zip(doc_ids, tile["component_id"].tolist()))
        parents = {}

        def find_root(doc_id: int) -> int:
            while component_by_doc[doc_id] in parents:
                component_by_doc[doc_id] = parents[component_by_doc[doc_id]]
            return component_by_doc[doc_id]

        for doc_id, neighbours in zip(doc_ids, tile["partners"]):
            for neighbour in neighbours.tolist():
                roots = find_root(doc_id), find_root(neighbour)
                if roots[0] != roots[1] and minhash.are_similar(
                    shingle_sets[doc_id], shingle_sets[neighbour]
                ):
                    parents[max(roots)] = min(roots)
                    yield doc_id, neighbour

    shingles_by_id = (
        candidates.select("doc_id", "shingles").repartition("doc_id").groupBy("doc_id")
    )
    edges_with_shingles = candidate_edges.join(
        shingles_by_id.agg(F.max("shingles").alias("shingles")), "doc_id"
    )
    return map_groups(
        edges_with_shingles, "tile", verify_tile, "doc_id long, partner long"
    )
