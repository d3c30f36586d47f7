"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%, and cardinalities up to a few hundred are exact.
SKETCH_BITS = 14


def build_distinct_sketch(column: Column | str) -> Column:
    """Aggregate values into a sketch of at most 16 KB."""
    return F.hll_sketch_agg(column, SKETCH_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
