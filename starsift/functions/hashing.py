"""Deterministic pseudo-random values derived from a seed and a row's keys.

Unlike ``rand()``, the results are stable across row order, partitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, md5, shiftrightunsigned, xxhash64


def seeded_md5(seed: int, *keys: Column | str) -> Column:
    """Return the MD5 hex digest of ``seed:key:key``, which other systems can reproduce."""
    return md5(concat_ws(":", lit(str(seed)), *keys))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)
