"""Deterministic pseudorandom values derived by hashing a row's key columns.

Unlike `rand`, these do not depend on partitioning, so a retried task or a rerun on another
cluster produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def random_sort_key(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a pseudorandom 64-bit sort key. Different salts produce independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_columns)


def uniform(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    bits = F.shiftrightunsigned(
        random_sort_key(seed, salt, *key_columns), 64 - _MANTISSA_BITS
    )
    return bits * 2.0**-_MANTISSA_BITS
