"""Deterministic pseudorandom values derived from a seed and a row's key.

``rand(seed)`` depends on partitioning and on row order after a shuffle. These hash-based values
do not, so they are reproducible across task retries, reruns and cluster sizes.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Generate 64 random bits. Different salts give independent values for the same seed."""
    return xxhash64(lit(f"{salt}/{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1)."""
    bits = shiftrightunsigned(random_bits(seed, salt, *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def random_index(size: Column, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a random integer in [0, ``size``), or null if ``size`` is not positive."""
    return when(size > 0, pmod(random_bits(seed, salt, *keys), size))


def standard_normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample from N(0, 1) using the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - uniform(seed, f"{salt}/radius", *keys)))
    return radius * cos(2 * math.pi * uniform(seed, f"{salt}/angle", *keys))
