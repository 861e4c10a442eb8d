"""Fits that run in one task each, so that a cluster runs many of them side by side.

A cross-validated suite holds hundreds of small fits.  Run as distributed jobs,
each pays for scheduling at every iteration; run as one task, it pays once.
``ROWS`` bounds what a task receives; a larger table is sampled within each
class by a hash of the row, so the class shares stay and the draw doesn't
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 100_000


def at_most(train: DataFrame, rows: int, count: int) -> DataFrame:
    """About ``rows`` of the ``count`` rows of (features, label), or all if there are no more."""
    if count <= rows:
        return train
    return train.where(F.pmod(F.xxhash64("features", "label"), F.lit(1 << 30)) / (1 << 30) < rows / count)


def fit_in_one_task(train: DataFrame, fit: Callable[[np.ndarray, np.ndarray], str], rows: int = ROWS) -> str:
    """What ``fit`` makes, as text, of the features and labels of at most about ``rows`` rows."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        x, y = np.stack(part["features"].to_numpy()), part["label"].to_numpy(np.float64)
        order = np.lexsort((y, *x.T))
        return pd.DataFrame({"model": [fit(x[order], y[order])]})

    drawn = at_most(train.select("features", "label"), rows, train.count())
    return drawn.groupBy().applyInPandas(run, "model string").first()["model"]
