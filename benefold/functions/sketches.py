"""HyperLogLog sketches: approximate distinct counts that can be merged across groups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

# 2**14 registers give a standard error of about 0.8%. Low-cardinality sketches are much smaller.
SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate function: sketch the non-null values, hashing them so empty strings are counted."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Return a sketch's estimated distinct count, or 0 if the sketch is null."""
    return zeroifnull(hll_sketch_estimate(sketch))
