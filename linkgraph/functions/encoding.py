"""Integer encoding of ranks.

A rank scaled by the page count and 1e6 and floored gives an integer that is stable
against last-bit differences in floating-point summation order.  The small odd offset
moves the rounding boundary away from short decimals such as 0.0265625.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset added before flooring, chosen to sit between short decimal fractions.
ROUNDING_OFFSET = 0.41421356


def rank_fixed_point(rank: Column | str, num_pages: int) -> Column:
    rank = F.col(rank) if isinstance(rank, str) else rank
    return F.floor(rank * F.lit(float(num_pages)) * F.lit(1e6) + F.lit(ROUNDING_OFFSET)).cast("bigint")
