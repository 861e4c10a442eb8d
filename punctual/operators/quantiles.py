"""Exact, linearly interpolated quantiles that scale with the data.

Values are first counted per distinct value (combined map-side), then
running counts in value order come from the bucketed running totals, so no
task ever holds a whole column.  The quantile at probability p sits at the
0-based position p * (count - 1) among the sorted values; between two
values it is interpolated linearly, as numpy and pandas do by default.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.ranking import log_bucket, running_totals


def long_values(df: DataFrame, cols: list[str], name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` to (column, value double) rows, leaving out nulls and NaN."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
        ).alias("_kv")
    ).select(f"_kv.{name}", f"_kv.{value}")
    return stacked.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def value_counts_by_group(values: DataFrame, group_cols: list[str], value: str = "value") -> DataFrame:
    """(group..., value, n, start): n rows hold the value, ``start`` of them sort before it."""
    counted = values.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("n"))
    return running_totals(counted, group_cols, [value], ["n"], log_bucket(value), prefix="start_").withColumnRenamed(
        "start_n", "start"
    )


def quantiles_from_counts(
    counted: DataFrame,
    group_cols: list[str],
    probs: list[float],
    value: str = "value",
    names: list[str] | None = None,
) -> DataFrame:
    """Quantiles from a (group..., value, n, start) table made by :func:`value_counts_by_group`."""
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    totals = counted.groupBy(*group_cols).agg(F.sum("n").alias("count"))
    with_total = counted.join(totals, on=group_cols)
    picks = []
    for p, name in zip(probs, names):
        pos = F.lit(p) * (F.col("count") - F.lit(1)).cast("double")
        lo = F.floor(pos)
        hi = F.ceil(pos)
        holds_lo = (lo >= F.col("start")) & (lo < F.col("start") + F.col("n"))
        holds_hi = (hi >= F.col("start")) & (hi < F.col("start") + F.col("n"))
        picks += [
            F.max(F.when(holds_lo, F.col(value))).alias(f"_lo_{name}"),
            F.max(F.when(holds_hi, F.col(value))).alias(f"_hi_{name}"),
            F.first(pos - lo).alias(f"_fr_{name}"),
        ]
    agg = with_total.groupBy(*group_cols).agg(F.first("count").alias("count"), *picks)
    cols = [F.col(c) for c in [*group_cols, "count"]]
    for name in names:
        lo, hi, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        cols.append((lo + fr * (hi - lo)).alias(name))
    return agg.select(*cols)


def exact_quantiles(
    values: DataFrame,
    group_cols: list[str],
    probs: list[float],
    value: str = "value",
    names: list[str] | None = None,
) -> DataFrame:
    """One row per group: ``count`` and one interpolated quantile per probability.

    ``values`` holds non-null numbers in ``value``; groups with no values do
    not appear (callers outer-join them where they must).
    """
    return quantiles_from_counts(value_counts_by_group(values, group_cols, value), group_cols, probs, value, names)
