"""Deterministic pseudo-random column expressions.

Each value is a hash of the row's key columns and a salt, so it is stable across runs, partitioning
changes and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.text import ColumnOrName

_RANDOM_RESOLUTION = 2**52


def seeded_randint(low: int, high: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a deterministic pseudo-random integer between ``low`` and ``high``, inclusive."""
    return F.pmod(F.xxhash64(F.lit(salt), *key_cols), F.lit(high - low + 1)) + low


def seeded_uniform(salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a deterministic pseudo-random number in the range [0, 1)."""
    return (
        seeded_randint(0, _RANDOM_RESOLUTION - 1, salt, *key_cols) / _RANDOM_RESOLUTION
    )
