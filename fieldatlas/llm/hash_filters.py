"""A filter of fixed size that tells most rows without a partner before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """2**24 bits (2 MB, whatever the input), set for the leading bits of the 64-bit column ``hash``."""
    leading = hashes.select(F.shiftrightunsigned("hash", 64 - BITS).alias("bits")).distinct().toPandas()
    marked = np.zeros(2**BITS, bool)
    marked[leading["bits"].to_numpy(np.int64)] = True
    return np.packbits(marked, bitorder="little")


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash is certainly not among those of the filter."""
    leading = np.asarray(hashes).astype(np.int64).view(np.uint64) >> np.uint64(64 - BITS)
    return (bits[leading >> np.uint64(3)] >> (leading & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
