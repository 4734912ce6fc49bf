"""Bitmaps of integer keys, with one 64-bit word per block for cheap ``bit_or`` aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_index(key: str) -> Column:
    return F.shiftright(key, 6)


def bit_mask(key: str) -> Column:
    """Return a 64-bit mask with only the bit for the key's offset within its block set."""
    return F.expr(f"shiftleft(1L, CAST({key} & 63 AS int))")
