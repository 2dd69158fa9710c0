"""Maps of a fixed number of bits that tell tasks which hashes may matter.

A map never misses a hash it was made from, and passes some others, which the
join after it drops.  Its size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAP_BITS = 24


def bit_map(hashes: DataFrame) -> np.ndarray:
    """A bit for each row of a table with one column of hashes."""
    grams = hashes.toDF("gram")
    place = F.col("gram").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    bits = grams.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast((gram & {(1 << MAP_BITS) - 1}L) & 63L as int))")).alias("bits"))
    found = bits.toPandas()
    out = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    out[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positions of the hashes whose bit is set."""
    place = hashes & np.uint64((1 << MAP_BITS) - 1)
    return np.flatnonzero(bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1))
