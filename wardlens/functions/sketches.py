"""Mergeable distinct counts using theta sketches, unaffected by duplicates or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch retains 2**14 hashes (128 KB). It is exact up to that cardinality and has a standard
# error of 0.8% above it.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's values into a theta sketch."""
    return F.theta_sketch_agg(column, SKETCH_BITS)


def merged_estimate(sketch_col: str) -> Column:
    """Union the sketches in a group and estimate the distinct count."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, SKETCH_BITS))


def union_estimate(left_col: str, right_col: str) -> Column:
    return F.theta_sketch_estimate(F.theta_union(left_col, right_col, SKETCH_BITS))


def intersection_estimate(left_col: str, right_col: str) -> Column:
    return F.theta_sketch_estimate(F.theta_intersection(left_col, right_col))
