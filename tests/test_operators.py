"""Test the distributed operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tests.comparison import assert_same_rows, to_tuples, values
from wardlens.functions.times import HOUR, time_bucket_start
from wardlens.operators.components import label_components
from wardlens.operators.cooccurrence import count_ordered_pairs, count_cooccurrences
from wardlens.operators.frames import filter_by_time_ranges, repeat_rows, sort_if
from wardlens.operators.joins import (
    broadcast_if_small,
    pushdown_join,
    flag_matched_keys,
    salted_join,
)
from wardlens.operators.neighbours import find_nearest_sets
from wardlens.operators.quantiles import exact_quantiles
from wardlens.operators.ranges import range_maxima
from wardlens.operators.running import (
    max_before,
    min_after,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from wardlens.operators.sessions import sessionize


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    def create_df(rows, *columns):
        table = pa.table(dict(zip(columns, map(list, zip(*rows)))))
        return spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )

    return create_df


@pytest.fixture
def many_partitions(configure, no_broadcast):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, draw, no_broadcast, how):
    fact_df = frame(
        [(draw.choice([0, 0, 1, 9, None, n % 7]), n % 50) for n in range(600)],
        "key",
        "n",
    )
    dim_df = frame([(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")], "key", "name")
    salted_df = salted_join(fact_df, dim_df, "key", how, rows_per_lane=20)
    assert_same_rows(salted_df, fact_df.join(dim_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    fact_df = spark.range(30_000).withColumn("key", F.lit(0))
    joined_df = salted_join(
        fact_df, spark.range(5).toDF("key"), "key", rows_per_lane=100
    )
    sizes = [
        size for _, size in to_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 10_000


def test_join_on_duplicates_and_sort_on_tied_keys_avoid_skew(
    spark, many_partitions, configure
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    tied_df = spark.range(30_000, numPartitions=6).selectExpr(
        "id div 30000 AS key", "id"
    )
    duplicates_df = tied_df.drop("id")
    joined_df = salted_join(
        duplicates_df, spark.range(5).toDF("key"), "key", rows_per_lane=20_000
    )
    for df in (joined_df, sort_if(True, tied_df, "key")):
        sizes = df.rdd.glom().map(len).collect()
        assert sum(sizes) == 30_000 and max(sizes) <= 10_000


@pytest.mark.parametrize("max_orphans", [1, 2])
def test_flag_matched_keys_is_independent_of_orphan_limit(
    spark, no_broadcast, max_orphans
):
    fact_df = spark.range(40).selectExpr("id % 5 AS key", "id")
    dim_df = spark.range(2, 9).toDF("key")
    flagged_df = flag_matched_keys(
        fact_df, dim_df, "key", "known", ["key", "id"], max_orphans
    )
    assert_same_rows(flagged_df, fact_df.withColumn("known", F.col("key") >= 2))


@pytest.mark.parametrize("max_keys", [2, 3])
def test_pushdown_join_is_independent_of_key_limit(spark, frame, max_keys):
    fact_df = spark.range(40).withColumn("key", F.col("id") % 5).select("key", "id")
    dim_df = frame([(1, "a"), (3, "b"), (8, "c")], "key", "name")
    assert_same_rows(
        pushdown_join(fact_df, dim_df, "key", max_keys), fact_df.join(dim_df, "key")
    )


def test_broadcast_hint_applies_only_to_small_dataframes(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**12)
    assert (
        broadcast_if_small(small_df) is not small_df
        and broadcast_if_small(large_df) is large_df
    )
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    assert broadcast_if_small(unknown_size_df) is not unknown_size_df


def test_repeated_rows_are_numbered_across_chunks(frame):
    result = repeat_rows(
        frame([("a", 1), ("b", 4), ("c", 9)], "name", "n"), "n", "no", chunk=4
    )
    expected = [
        (name, n, i) for name, n in zip("abc", (1, 4, 9)) for i in range(1, n + 1)
    ]
    assert sorted(to_tuples(result)) == expected


def test_outlier_timestamp_gets_separate_scan_range(spark, frame, tmp_path, capsys):
    days = [datetime(2150, 1, 1) + timedelta(days=n) for n in range(400)]
    frame(zip(days), "time").write.parquet(str(tmp_path / "days"))
    stored_df = spark.read.parquet(str(tmp_path / "days"))
    lookup_df = frame(zip([days[3], days[380], days[395], None]), "time")

    filtered_df = filter_by_time_ranges(stored_df, lookup_df, "time", max_ranges=2)
    assert sorted(values(filtered_df, "time")) == [days[3], *days[380:396]]
    filtered_df.explain()
    assert "PushedFilters: [Or(" in capsys.readouterr().out
    assert filter_by_time_ranges(
        stored_df, lookup_df.where("time IS NULL"), "time"
    ).isEmpty()


def test_sliced_running_aggregates_match_window_functions(frame, draw):
    df = frame(
        [
            (draw.choice("aab"), n, draw.choice([None, *range(-5, 50)]))
            for n in range(-100, 100)
        ],
        "key",
        "position",
        "value",
    )
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumns(
        {
            "earlier": F.count("*").over(preceding_window),
            "total": F.zeroifnull(F.sum("value").over(preceding_window)),
            "peak": F.max("value").over(preceding_window),
            "trough": F.min("value").over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    result = with_running_aggregates(
        df,
        ["key"],
        ["position"],
        F.floor(F.col("position") / 7),
        earlier=rows_before(),
        total=sum_before("value"),
        peak=max_before("value"),
        trough=min_after("value"),
    )
    assert_same_rows(result, expected)


def test_sessionize_matches_sequential_scan(frame, draw):
    gap = timedelta(seconds=3)
    origin = datetime(1969, 12, 31, 23, 58)
    events = [
        (draw.choice("ab"), origin + timedelta(seconds=draw.randrange(480) / 2))
        for _ in range(220)
    ]
    sessions = []
    for key, time in sorted(events):
        if sessions and sessions[-1][0] == key and time - sessions[-1][2] <= gap:
            sessions[-1] = (key, sessions[-1][1], time)
        else:
            sessions.append((key, time, time))
    result = sessionize(
        frame([*events, ("a", None)], "key", "time"), ["key"], "time", gap
    )
    assert sorted(to_tuples(result)) == sessions


def test_hourly_buckets_ignore_time_zone_and_handle_pre_epoch_times(frame):
    times = [
        datetime(2150, 3, 8, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(1900, 1, 1),
    ]
    hours = frame(zip(times), "time").select(time_bucket_start("time", HOUR))
    assert to_tuples(hours) == [
        (time.replace(minute=0, second=0, microsecond=0),) for time in times
    ]


def test_exact_quantiles_match_numpy(frame, draw):
    groups = {
        "spread": [draw.gauss(0, 1) * 10 ** draw.randrange(-9, 9) for _ in range(400)],
        "narrow": [60 + draw.random() / 1e6 for _ in range(101)],
        "tied": [draw.choice([-0.0, 0.0, 1.0]) for _ in range(50)],
        "extreme": [5e-324, -1e300, 1e300, 2.0],
        None: [4.0],
    }
    weights = {
        key: [draw.randint(1, 3) for _ in group] for key, group in groups.items()
    }
    rows = [(key, *pair) for key in groups for pair in zip(groups[key], weights[key])]
    rows += [
        (key, value, 1)
        for key in ("tied", "void")
        for value in (None, math.nan, math.inf)
    ]
    probs = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1.0}

    result = exact_quantiles(
        frame(rows, "key", "value", "n"), ["key"], "value", probs, weight="n"
    )
    assert {key: quantiles for key, *quantiles in to_tuples(result)} == {
        key: pytest.approx(
            np.quantile(np.repeat(group, weights[key]), list(probs.values())), 1e-12
        )
        for key, group in groups.items()
    }


@pytest.mark.parametrize("edges_per_task", [0, 1_000])
def test_connected_components_of_chain_star_and_isolated_nodes(
    frame, draw, many_partitions, monkeypatch, edges_per_task
):
    monkeypatch.setattr("wardlens.operators.components.EDGES_PER_TASK", edges_per_task)
    ids = draw.sample(range(-500, 500), 400)
    chain = ids[:200]
    star = ids[200:390]
    isolated = ids[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        (isolated[0],) * 2,
    ]
    labelled_df = label_components(
        frame(zip(ids), "node"), frame(edges * 2, "a", "b"), "node"
    )
    components = [chain, star, *([node] for node in isolated)]
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert sorted(to_tuples(labelled_df)) == sorted(expected)


@pytest.mark.parametrize(("min_groups", "block"), [(1, 1), (1, 10**6), (3, 20)])
def test_ordered_pair_counts_match_brute_force(
    frame, draw, configure, min_groups, block
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    groups = [
        {
            item * 10**10: draw.randrange(4)
            for item in draw.sample(range(12), draw.randint(1, 12))
        }
        for _ in range(60)
    ]
    groups += [
        {item * 10**10: item // 3 for item in range(size)} for size in (30, 40, 50)
    ]
    counts, distances = Counter(), Counter()
    for positions in groups:
        for a, b in permutations(positions, 2):
            if positions[a] < positions[b]:
                counts[a, b] += 1
                distances[a, b] += positions[b] - positions[a]
    members = [
        (n, *member)
        for n, positions in enumerate(groups)
        for member in positions.items()
    ]
    df = frame(members * 2, "group", "item", "at")
    result = count_ordered_pairs(
        df, "group", "item", "at", min_groups, wide=20, block=block
    )
    assert sorted(to_tuples(result)) == sorted(
        (a, b, n, distances[a, b], counts[b, a])
        for (a, b), n in counts.items()
        if n >= min_groups
    )


def test_cooccurrence_counts_include_wide_sets_via_lookup(frame, draw):
    sets = [sorted(draw.sample(range(12), draw.randint(1, 6))) for _ in range(40)]
    sets += [list(range(start, 40)) for start in (3, 5, 8)]
    counts = Counter(pair for items in sets for pair in combinations(items, 2))
    result = count_cooccurrences(
        frame(enumerate(sets), "id", "items"), "id", "items", 3, wide=20
    )
    assert sorted(to_tuples(result)) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= 3
    )


def test_range_maxima_match_brute_force(frame, draw):
    series = {"a": draw.sample(range(999), 64), "b": draw.sample(range(999), 21)}
    points = [(key, *point) for key in series for point in enumerate(series[key])]
    ranges = [
        (k, *bounds)
        for k in series
        for bounds in combinations(range(len(series[k]) + 1), 2)
    ]
    ranges_df = frame(
        [(n, *row) for n, row in enumerate(ranges)], "n", "key", "first", "stop"
    )
    result = range_maxima(
        ranges_df, frame(points, "key", "position", "value"), "key", "n", 4
    )
    assert sorted(to_tuples(result)) == list(
        enumerate(max(series[k][a:b]) for k, a, b in ranges)
    )


def test_exhaustive_search_finds_exact_jaccard_neighbours(frame, draw):
    sets = [
        (n, draw.choice([0, n // 2, n]), draw.sample(range(14), draw.randint(1, 6)))
        for n in range(150)
    ]
    sets += [(200 + n, n % 3, [20, 21, 22]) for n in range(12)] + [(300, 1, [99])]
    sets += [(400 + n, n, list(range(n, 9 + 2 * n))) for n in range(3)]
    sets += [(500 + n, n, list(range(100, 139))) for n in range(20)]
    sets += [(600 + n, n, list(range(1_000 + 9 * n, 2_500))) for n in range(20)]
    neighbours = defaultdict(list)
    for (a, owner_a, items_a), (b, owner_b, items_b) in permutations(sets, 2):
        if owner_a != owner_b and (intersection := set(items_a) & set(items_b)):
            neighbours[a].append((-len(intersection) / len({*items_a, *items_b}), b))
    expected = [
        (a, rank, b, -neg_similarity)
        for a, candidates in neighbours.items()
        for rank, (neg_similarity, b) in enumerate(sorted(candidates)[:3], 1)
    ]
    result = find_nearest_sets(
        frame(sets, "id", "owner", "items"), k=3, orders=64, reach=128
    )
    assert sorted(to_tuples(result)) == sorted(expected)
