"""Hashes for comparing rows without shuffling their values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def hash_row(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``. Two different rows collide with probability 2^-64.

    Spark's hash functions skip nulls, so each column's null flag is hashed too. Otherwise, moving
    a value to an adjacent null column would not change the hash.
    """
    return xxhash64(*columns, *map(isnull, columns))
