"""Range maximum queries over an indexed series, without scanning the rows in each range.

The series is stored as a segment tree of fixed-size blocks, each holding either values or the
maxima of its child blocks. A query reads at most two block slices per level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.frames import union_all
from wardlens.operators.joins import skew_aware_join

BLOCK_SIZE = 256


def range_maxima(
    ranges: DataFrame,
    series: DataFrame,
    key: str,
    by: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``maximum`` over all non-empty ranges, grouped by the column ``by``.

    ``series`` has a ``value`` for each non-null ``key`` and contiguous, 0-based ``position``.
    ``ranges`` has the ``key``, a ``first`` position and an exclusive ``stop``. Both are read
    several times, so materialize them if they are expensive to compute.
    """
    max_length = (series.agg(F.max("position")).first()[0] or 0) + 1
    widths = [1]
    while widths[-1] * block_size < max_length:
        widths.append(widths[-1] * block_size)
    blocks = union_all(
        _build_tree_level(series, key, width, block_size) for width in widths
    )

    offset = F.col("block") * block_size
    start = F.greatest(F.col("low") - offset, F.lit(0))
    length = F.least(F.col("high") - offset, F.lit(block_size)) - start
    probes = (
        ranges.withColumn("width", F.explode(F.lit(widths).cast("array<long>")))
        .selectExpr(
            by, key, "width", "(first + width - 1) div width low", "stop div width high"
        )
        .filter("low < high")
        .withColumn(
            "ends", F.expr(f"array(low div {block_size}, (high - 1) div {block_size})")
        )
        .withColumn("block", F.explode(F.array_distinct("ends")))
        .drop("ends")
    )
    values_in_range = F.slice("values", (start + 1).cast("int"), length.cast("int"))
    joined = skew_aware_join(probes, blocks, [key, "width", "block"])
    return joined.groupBy(by).agg(F.max(F.array_max(values_in_range)).alias("maximum"))


def _build_tree_level(
    series: DataFrame, key: str, width: int, block_size: int
) -> DataFrame:
    """Build one tree level, where each value is the maximum over ``width`` positions."""
    return (
        series.groupBy(key, F.expr(f"position div {width} AS cell"))
        .agg(F.max("value").alias("value"))
        .groupBy(key, F.expr(f"cell div {block_size} AS block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "value")))["value"].alias(
                "values"
            )
        )
        .withColumn("width", F.lit(width).cast("long"))
    )
