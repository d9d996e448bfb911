"""Seeded pseudo-random numbers that depend only on a seed and row values.

Spark's ``rand()`` depends on partitioning; these hash the seed, a stream number and
key columns instead, so the same rows get the same draws on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO53 = float(2**53)


def seeded_uniform(seed: int, stream: int, *keys) -> Column:
    """Uniform draw in [0, 1) from ``xxhash64(seed, stream, keys...)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), *cols)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO53)


def seeded_exponential(mean: float, seed: int, stream: int, *keys) -> Column:
    """Exponential draw of the given mean by inverse CDF."""
    u = seeded_uniform(seed, stream, *keys)
    return -F.lit(float(mean)) * F.log(F.lit(1.0) - u)


def seeded_normal(sd: float, seed: int, stream: int, *keys) -> Column:
    """Normal(0, sd) draw by the Box-Muller transform on two hashed uniforms."""
    u1 = seeded_uniform(seed, stream, *keys)
    u2 = seeded_uniform(seed, stream + 1, *keys)
    r = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1))
    return F.lit(float(sd)) * r * F.cos(F.lit(2.0 * math.pi) * u2)
