"""Deterministic random draws as column expressions.

A draw is a hash of (seed, stream name, row key), so a row's values depend
only on its key and the seed, never on partitioning or task order, and any
slice of a generated table can be regenerated on its own.
"""

from __future__ import annotations

import math
from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform(seed: int, stream: str, *key: Column) -> Column:
    """Uniform double in [0, 1)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *key)
    return (h.bitwiseAND(F.lit(_MASK53))).cast("double") / F.lit(float(1 << 53))


def normal(seed: int, stream: str, *key: Column) -> Column:
    """Standard normal draw (Box-Muller over two uniforms)."""
    u1 = uniform(seed, stream + ".a", *key)
    u2 = uniform(seed, stream + ".b", *key)
    return F.sqrt(F.lit(-2.0) * F.log(F.greatest(u1, F.lit(1e-12)))) * F.cos(F.lit(2 * math.pi) * u2)


def integer_between(u: Column, low: int, high: int) -> Column:
    """Integer in [low, high] from a uniform draw."""
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int")

