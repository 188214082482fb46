"""Seeded pseudo-random values derived from row content.

Every random choice in the package is a hash of a seed and the row's own
values, so results survive task retries, recomputation and any change of
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit hash of the seed and the given columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), *parts)


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) derived from the seed and the columns."""
    h = seeded_hash(seed, *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
