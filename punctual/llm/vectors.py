"""Read a column of vectors: which rows count, and how they look as a matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Neither null, empty nor zero, and without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def of_one_length(df: DataFrame, vector: str) -> DataFrame:
    """Usable rows whose vector has the most frequent length (of equally frequent ones, the longest)."""
    good = df.where(usable(vector))
    lengths = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return good.where(F.size(vector) == (lengths[0]["size"] if lengths else 0))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def sample(df: DataFrame, vector: str, rows: int) -> np.ndarray:
    """About ``rows`` vectors (twice as many at most), drawn by a hash of their values."""
    n = df.count()
    draw = F.pmod(F.xxhash64(vector, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return matrix(df.where(draw < rows / max(n, 1)).select(vector).limit(2 * rows).toPandas()[vector])
