"""Randomness made from a row's key and a seed.

Unlike ``rand()``, these give the same value under any partitioning and when a lost task is run again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 42


def seeded_hash(key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """The hexadecimal MD5 of the key's text followed by the seed, which any other tool can reproduce."""
    return F.md5(F.concat(as_column(key).cast("string"), F.lit(str(seed))))


def seeded_fraction(key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """The first eight digits of :func:`seeded_hash` as a number in [0, 1)."""
    return F.conv(F.substring(seeded_hash(key, seed), 1, 8), 16, 10).cast(
        "long"
    ) / float(2**32)


def random_bits(stream: str, *keys: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """64 random bits per key. Draws from differently named streams are independent."""
    return F.xxhash64(F.lit(f"{stream}:{seed}"), *keys)


def random_index(
    size: Column | int, stream: str, *keys: ColumnOrName, seed: int = DEFAULT_SEED
) -> Column:
    """An even draw from ``0..size-1``."""
    return F.pmod(random_bits(stream, *keys, seed=seed), F.lit(size))


def random_uniform(
    stream: str, *keys: ColumnOrName, seed: int = DEFAULT_SEED
) -> Column:
    """An even draw from [0, 1)."""
    return F.shiftrightunsigned(random_bits(stream, *keys, seed=seed), 11) / float(
        2**53
    )


def random_choice(
    options: Column, stream: str, *keys: ColumnOrName, seed: int = DEFAULT_SEED
) -> Column:
    """An even draw from a non-empty array."""
    return options[random_index(F.size(options), stream, *keys, seed=seed).cast("int")]
