"""Reproducible pseudo-random numbers derived from keys.

A seeded random generator depends on how rows are partitioned and in what
order they arrive.  Hashing ``seed:purpose:key`` instead gives every row the
same draw on any cluster, any partitioning and any rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 13  # 52 bits: exactly representable in a double
_SCALE = float(16**_HEX_DIGITS)


def keyed_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform draw in [0, 1) from the md5 of ``seed:purpose:key...``."""
    parts = [F.lit(f"{seed}:{purpose}")] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("double") / F.lit(_SCALE)
