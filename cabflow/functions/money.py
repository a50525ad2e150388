"""Money and distance as exact integers.

Summing doubles depends on the order of addition; summing whole cents does
not, so revenue totals are the same on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column | str) -> Column:
    """Dollar amount times 100, rounded half away from zero to a whole cent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100)).cast("bigint")
