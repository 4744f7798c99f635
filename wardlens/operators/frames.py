"""General-purpose DataFrame utilities."""

import heapq
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.times import DAY
from wardlens.operators.sessions import aggregate_slice_spans
from wardlens.sinks.folders import shared_location

COPIES_PER_CHUNK = 50_000
MAX_TIME_RANGES = 8
ROWS_PER_TASK = 1_500_000


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_location(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for a ``with`` block. Unlike a checkpoint, it is cleaned up on exit."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def estimate_num_partitions(rows: DataFrame) -> int:
    """Count the rows and return a number of partitions that bounds memory use per task.

    The session's shuffle partition count does not scale with the data, and Spark coalesces
    partitions by compressed size, which is a poor proxy for their size in memory.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(rows.count() / ROWS_PER_TASK), cores)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sort_if(ordered: bool, rows: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending with nulls last if ``ordered`` is true; otherwise skip the shuffle.

    The remaining columns break ties. This spreads duplicate keys across tasks and, unlike a random
    or positional tie-breaker, still allows predicate pushdown through the sort.
    """
    keys = [*columns, *(column for column in rows.columns if column not in columns)]
    return rows.orderBy(*map(F.asc_nulls_last, keys)) if ordered else rows


def filter_by_time_ranges(
    rows: DataFrame,
    reference_df: DataFrame,
    time_col: str,
    max_ranges: int = MAX_TIME_RANGES,
) -> DataFrame:
    """Filter to a few time ranges that cover all of ``reference_df``, to enable file skipping.

    Ranges are split at the largest gaps, so an outlier timestamp does not force a scan of all the
    years in between. Only one span per calendar week is collected to the driver.
    """
    weeks = sorted(aggregate_slice_spans(reference_df, [], time_col, 7 * DAY).collect())
    if not weeks:
        return rows.filter(F.lit(False))
    gaps = (
        (prev_week.end, next_week.start) for prev_week, next_week in pairwise(weeks)
    )
    largest_gaps = heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [weeks[0].start, *chain.from_iterable(sorted(largest_gaps)), weeks[-1].end]
    predicates = (
        f"{time_col} BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return rows.filter(" OR ".join(predicates))


def get_largest_array_keys(
    rows: DataFrame, key: str, array: str, threshold: int, n: int
) -> list:
    """Return the keys of the top ``n`` rows by array size, among those above ``threshold``."""
    oversized = rows.select(key, F.size(array).alias("_size")).filter(
        F.col("_size") > threshold
    )
    return [row[key] for row in oversized.orderBy(F.desc("_size"), key).take(n)]


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), with a 1-based index in ``index_col``.

    Copies are generated in chunks across tasks, so a large count does not overload a single task.
    """
    chunk_start = F.explode(F.sequence(F.lit(1), F.col(count_col), F.lit(chunk)))
    chunk_end = F.least(F.col("_first") + (chunk - 1), F.col(count_col))
    return (
        rows.withColumn("_first", chunk_start)
        .repartition(*rows.columns, "_first")
        .withColumn(index_col, F.explode(F.sequence("_first", chunk_end)))
        .drop("_first")
    )
