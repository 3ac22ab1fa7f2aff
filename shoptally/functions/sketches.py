"""Bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2^14 registers: at most 16 KiB per sketch and a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(text: Column | str) -> Column:
    """Aggregate the non-null values of `text` into a mergeable HyperLogLog sketch.

    The text is hashed first because the sketch would ignore empty strings.
    """
    return hll_sketch_agg(when(isnotnull(text), xxhash64(text)), _REGISTER_BITS)
