"""Estimated distinct counts for many groups of very different size."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_estimate(column: str, rsd: float) -> Column:
    """Estimated number of distinct non-null values, with relative standard deviation ``rsd``.

    The sketch of a group is a short list of hashes at first and grows with
    the group, so a product with one reviewer costs a few bytes.  Sketches of
    fixed size take kilobytes each at the same precision.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, registers))
