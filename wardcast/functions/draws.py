"""Deterministic per-row random numbers.

Each value is a hash of the seed, a salt and the row key. Unlike ``rand``, it is stable
across input ordering, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_BITS = 53


def uniform_random(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform random value in [0, 1). Different salts produce independent values."""
    row_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(row_hash, 64 - MANTISSA_BITS) / float(2**MANTISSA_BITS)


def uniform_noise(half_width: float, seed: int, *key_cols: Column | str) -> Column:
    """Return noise uniformly distributed between ``-half_width`` and ``half_width``."""
    return (uniform_random(seed, "noise", *key_cols) * 2 - 1) * half_width
