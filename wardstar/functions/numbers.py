"""Column expressions for measure rounding and deterministic hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    md5,
    rint,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from wardstar.functions import as_column

# Truncate hashes to 52 bits to avoid precision loss in tools that store all numbers as doubles.
_HASH_BITS = 52


def round_measure(value: Column | str) -> Column:
    """Round a double to two decimal places using binary arithmetic and half-even rounding.

    ``round`` and ``bround`` use the decimal representation instead, so they round 1.015 up even
    though the underlying double is slightly smaller.
    """
    return rint(as_column(value) * 100) / 100


def hashed_key(natural_key: Column | str) -> Column:
    """Derive a positive surrogate key for a small dimension from the MD5 of its natural key.

    The key is stable across loads and reproducible in other systems.
    """
    hex_prefix = substring(md5(natural_key), 1, _HASH_BITS // 4)
    return conv(hex_prefix, 16, 10).cast("bigint") + 1


def hash_fraction(value: Column | str, seed: int) -> Column:
    """Hash a value and seed to a deterministic, uniformly distributed number in [0, 1)."""
    hashed = xxhash64(value, lit(seed).cast("bigint"))
    return shiftrightunsigned(hashed, 64 - _HASH_BITS) / 2**_HASH_BITS


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))
