"""Deterministic pseudo-random values derived from a row's key, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(key: Column, salt: object) -> Column:
    """Return the first 32 bits of the MD5 hash of ``salt:key``, which is reproducible in other engines."""
    digest = F.md5(F.concat_ws(":", F.lit(str(salt)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_keyed_sample(key: Column, fraction: float, seed: int) -> Column:
    """Return whether a key is in the hash-based sample. For a given seed, a larger fraction selects a superset."""
    return portable_hash(key, seed) < fraction * 2**32


def uniform_hash(keys: list[Column], salt: object) -> Column:
    """Hash the keys to a uniform double in [0, 1) with 53 random bits. Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(str(salt)), *keys), 11) / float(2**53)
