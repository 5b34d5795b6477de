"""Digests for comparing dataset content, independent of partitioning and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    count,
    isnull,
    shiftright,
    xxhash64,
)


def row_hash(*columns: Column | str) -> Column:
    """Return a 64-bit hash of the columns. Unlike a plain hash, it is sensitive to the position of nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def content_digest(*columns: Column | str) -> Column:
    """Aggregate rows into a short digest that changes if any row is added, removed, modified or duplicated.

    The digest combines a count, an XOR and a sum, so tasks can partially aggregate and no group is ever collected.
    The sum detects pairs of duplicate rows that cancel out in the XOR.
    """
    hashed = row_hash(*columns)
    return concat_ws(
        "-", count("*"), F.hex(bit_xor(hashed)), F.hex(F.sum(shiftright(hashed, 36)))
    )
