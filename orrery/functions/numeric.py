"""Small numeric helpers shared by ranking operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimal places, so values that
# differ only by floating-point noise tie and fall back to the id order.
TIE_DECIMALS = 12


def tie_round(c: Column) -> Column:
    return F.round(c, TIE_DECIMALS)
