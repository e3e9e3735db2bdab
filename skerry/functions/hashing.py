"""Deterministic hash-based pseudorandom numbers that are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def unit_hash(*columns: Column | str, seed: int | str) -> Column:
    """Hash the column values and seed to a uniformly distributed number in ``[0, 1)``."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)
