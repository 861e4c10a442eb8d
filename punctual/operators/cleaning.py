"""Duplicate handling, imputation and standardization.

Exact duplicates compare every column with nulls equal to nulls; Spark's
``dropDuplicates`` and grouping both treat nulls that way, and both combine
map-side before the shuffle, so a row repeated a billion times costs one row
per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.quantiles import exact_quantiles, long_values


def drop_duplicates(df: DataFrame, subset: list[str] | None = None, key: str = "id") -> DataFrame:
    """One copy of each distinct row; with a subset, the copy with the lowest key."""
    if not subset:
        return df.dropDuplicates()
    others = [c for c in df.columns if c not in subset]
    picked = df.groupBy(*subset).agg(F.min_by(F.struct(*others), F.col(key)).alias("_row"))
    return picked.select(*subset, "_row.*").select(*df.columns)


def duplicate_summary(df: DataFrame, key: str = "id") -> DataFrame:
    """rows, distinct_rows, duplicates = rows - distinct_rows, and conflicting_ids:
    keys that appear in two or more different rows."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_variants"), F.lit(0))).cast("long").alias("duplicates"),
        F.count_if(F.col("_variants") >= 2).cast("long").alias("conflicting_ids"),
    )


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column over its non-null values (driver scalars)."""
    q = exact_quantiles(long_values(df, cols), ["column"], [0.5], names=["median"]).collect()
    found = {r["column"]: r["median"] for r in q}
    return {c: (float(found[c]) if found.get(c) is not None else None) for c in cols}


def impute_median(df: DataFrame, cols: list[str], medians: dict[str, float | None] | None = None) -> DataFrame:
    """Fill nulls with the column median (fitted here unless given); values become doubles."""
    medians = medians if medians is not None else column_medians(df, cols)
    filled = {
        c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")) for c in cols
    }
    return df.withColumns(filled)


def standardization_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """(mean, population std) per column; a zero or undefined std becomes 1."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    stats = {}
    for c in cols:
        mean = row[f"m_{c}"]
        std = row[f"s_{c}"]
        stats[c] = (float(mean) if mean is not None else 0.0, float(std) if std else 1.0)
    return stats


def standardize(df: DataFrame, cols: list[str], stats: dict[str, tuple[float, float]] | None = None, suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix>`` = (x - mean) / std with population std (std 0 -> 1)."""
    stats = stats or standardization_stats(df, cols)
    return df.withColumns(
        {f"{c}{suffix}": (F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in cols}
    )


def select_columns(df: DataFrame, names: list[str] | None = None, contains: str | None = None, dtype: str | None = None) -> DataFrame:
    """Project by a list of names, a name substring, or a Spark type name (such as 'int')."""
    if names is not None:
        return df.select(*names)
    keep = [
        f.name
        for f in df.schema.fields
        if (contains is None or contains in f.name) and (dtype is None or f.dataType.simpleString() == dtype)
    ]
    return df.select(*keep)


def cast_to_int(df: DataFrame, cols: list[str]) -> DataFrame:
    """Booleans become 0/1 and doubles truncate toward zero; a missing value stops the job."""
    return df.withColumns(
        {
            c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"missing value in {c}"))).otherwise(F.col(c).cast("long"))
            for c in cols
        }
    )


def nonfinite_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """NaN and positive or negative infinity become null (Spark keeps NaN apart from null)."""
    def clean(c: str):
        x = F.col(c).cast("double")
        return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)

    return df.withColumns({c: clean(c) for c in cols})


def fill_constant(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    """Missing and non-finite values become ``value``."""
    cleaned = nonfinite_to_null(df, cols)
    return cleaned.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def align_columns(df: DataFrame, expected: list[str], fill: float = 0) -> DataFrame:
    """Exactly the expected columns in order: missing ones added as ``fill``, extra ones dropped."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(fill).alias(c) for c in expected])
