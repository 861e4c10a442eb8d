"""Profiling operators: one pass over the table for many columns.

Wide statistics are computed by unpivoting the columns into (column, value)
rows and grouping once, so the number of jobs does not grow with the number
of columns and partial aggregation happens before any shuffle.  Small
per-column statistics (bounded by the column count, never by the rows) are
brought to the driver as literals where later steps need them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.operators.quantiles import quantiles_from_counts, value_counts_by_group
from punctual.operators.ranking import log_bucket, rank_within


def _names_frame(spark: SparkSession, names: list[str], col: str = "column") -> DataFrame:
    """A tiny frame listing column names in order, with their 1-based position."""
    return spark.range(1).select(
        F.posexplode(F.array(*[F.lit(n) for n in names])).alias("_pos", col)
    ).select((F.col("_pos") + 1).cast("int").alias("_order"), col)


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))


def schema_profile(df: DataFrame) -> DataFrame:
    """position, column, type, non_null, rows, columns: one aggregation pass."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"_nn{i}").cast("long").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.explode(entries).alias("_e"), "_rows").select(
        "_e.position", "_e.column", "_e.type", "_e.non_null",
        F.col("_rows").cast("long").alias("rows"), F.lit(len(fields)).cast("int").alias("columns"),
    )


def missing_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """column, missing, share: null (and NaN for floating columns) per column over all rows."""
    cols = cols or df.columns

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if _is_floating(df, c):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond)

    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(c).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").cast("long").alias("missing")) for i, c in enumerate(cols)])
    return agg.select(F.explode(entries).alias("_e"), "_rows").select(
        "_e.column", "_e.missing", F.try_divide(F.col("_e.missing").cast("double"), F.col("_rows").cast("double")).alias("share")
    )


def text_values(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Unpivot columns to (keep..., column, value string), values exact, nulls left out."""
    keep = keep or []
    stacked = df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_kv"),
    ).select(*keep, "_kv.column", "_kv.value")
    return stacked.where(F.col("value").isNotNull())


def distinct_counts(df: DataFrame, cols: list[str] | None = None, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """column, distinct: different non-null values per column (exact, or HyperLogLog++)."""
    cols = cols or df.columns
    names = _names_frame(df.sparkSession, cols)
    if approx:
        agg = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
        entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("long").alias("n")) for i, c in enumerate(cols)])
        return agg.select(F.explode(entries).alias("_e")).select("_e.column", F.col("_e.n").alias("approx_distinct"))
    per_value = text_values(df, cols).select("column", "value").distinct()
    counted = per_value.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    return (
        names.join(counted, on="column", how="left")
        .select("column", F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, value, n, rank: rank from 1 by n descending, ties by value (code points)."""
    counted = text_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ordered = counted.withColumn("_neg_n", -F.col("n"))
    ranked = rank_within(ordered, ["column"], ["_neg_n", "value"], log_bucket("_neg_n"), name="rank")
    return ranked.select("column", "value", "n", F.col("rank").cast("int").alias("rank"))


def value_shares(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, value, n, share of the column's non-null rows."""
    counted = text_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("column").agg(F.sum("n").alias("_total"))
    return counted.join(totals, on="column").select(
        "column", "value", "n", (F.col("n").cast("double") / F.col("_total").cast("double")).alias("share")
    )


def categorical_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, count, distinct, top (ties to the smallest value), freq."""
    counted = text_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = counted.groupBy("column").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("distinct"),
        F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("long").alias("freq"),
    )
    names = _names_frame(df.sparkSession, cols)
    return (
        names.join(summary, on="column", how="left")
        .select(
            "column",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
            "top",
            "freq",
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def column_value_counts(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """(by..., column, value, n, start) from a single scan of ``df``.

    Every per-column statistic below (counts, moments, extremes, quantiles,
    histograms, box plots, densities) is computed from this table of
    distinct values, so the source is read once however many statistics are
    asked for.  It is kept (memory, spilling to disk) because several
    statistics read it; a lost block is recomputed from its lineage.
    """
    by = by or []
    stacked = df.select(
        *[F.col(b) for b in by],
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_kv"),
    ).select(*by, "_kv.column", "_kv.value")
    stacked = stacked.where(F.col("value").isNotNull() & ~F.isnan(F.col("value")))
    return value_counts_by_group(stacked, [*by, "column"]).persist(StorageLevel.MEMORY_AND_DISK)


def weighted_moments(counted: DataFrame, groups: list[str]) -> DataFrame:
    """groups..., count, mean, std (sample; null below 2 values), min, max from distinct-value counts."""
    first = counted.groupBy(*groups).agg(
        F.sum("n").alias("count"),
        (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    spread = counted.join(first.select(*groups, F.col("mean").alias("_m")), on=groups).groupBy(*groups).agg(
        F.sum(F.col("n") * (F.col("value") - F.col("_m")) * (F.col("value") - F.col("_m"))).alias("_ss")
    )
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - F.lit(1)).cast("double")))
    return first.join(spread, on=groups).select(*groups, F.col("count").cast("long").alias("count"), "mean", std.alias("std"), "min", "max")


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, count, mean, std (sample), min, p25, p50, p75, max over non-null values (one scan)."""
    counted = column_value_counts(df, cols)
    basic = weighted_moments(counted, ["column"]).drop("count")
    quarts = quantiles_from_counts(counted, ["column"], [0.25, 0.5, 0.75], names=["p25", "p50", "p75"])
    names = _names_frame(df.sparkSession, cols)
    joined = names.join(quarts, on="column", how="left").join(basic, on="column", how="left")
    return joined.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
        "_order",
    ).orderBy("_order").drop("_order")


def crosstab_label(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """column, value, late, on_time, total, on_time_share (rows with a null label left out)."""
    labelled = df.where(F.col(label).isNotNull())
    values = text_values(labelled, cols, keep=[label])
    counted = values.groupBy("column", "value").agg(
        F.count_if(F.col(label) == 0).cast("long").alias("late"),
        F.count_if(F.col(label) == 1).cast("long").alias("on_time"),
    )
    total = F.col("late") + F.col("on_time")
    return counted.select(
        "column", "value", "late", "on_time", total.alias("total"),
        F.try_divide(F.col("on_time").cast("double"), total.cast("double")).alias("on_time_share"),
    )


MOMENTS = ["n", "mx", "my", "sxx", "syy", "sxy"]


def _pair_moments(width: int):
    """For ``mapInPandas``: one row per task and pair of columns, from matrix products over whole batches."""
    left, right = np.triu_indices(width)

    def moments(batches):
        shift = np.full(width, np.nan)
        sums = np.zeros((4, width, width))
        lowest, highest = np.full((width, width), np.inf), np.full((width, width), -np.inf)
        for batch in batches:
            if batch.empty:
                continue
            x = batch.to_numpy(dtype=np.float64, na_value=np.nan)
            known = np.isfinite(x)
            x = np.where(known, x, np.nan)
            # sums of distances from a middle value keep their digits even where the values are large and close together
            middle = np.take_along_axis(np.sort(x, axis=0), (known.sum(axis=0)[None, :] - 1) // 2, axis=0)[0]
            shift = np.where(np.isnan(shift), middle, shift)
            d, w = np.where(known, x - shift, 0.0), known.astype(np.float64)
            sums += np.stack([w.T @ w, d.T @ w, (d * d).T @ w, d.T @ d])
            for j in range(width):
                shared = x[known[:, j]]
                lowest[:, j] = np.fmin(lowest[:, j], np.fmin.reduce(shared, axis=0, initial=np.inf))
                highest[:, j] = np.fmax(highest[:, j], np.fmax.reduce(shared, axis=0, initial=-np.inf))
        met = sums[0][left, right] > 0
        i, j = left[met], right[met]
        n, total, squares, products = sums
        n, tx, ty = n[i, j], total[i, j], total[j, i]
        yield pd.DataFrame(
            {
                "i": i, "j": j, "n": n, "mx": shift[i] + tx / n, "my": shift[j] + ty / n,
                "sxx": squares[i, j] - tx * tx / n, "syy": squares[j, i] - ty * ty / n, "sxy": products[i, j] - tx * ty / n,
                "x_low": lowest[i, j], "x_high": highest[i, j], "y_low": lowest[j, i], "y_high": highest[j, i],
            }
        )

    return moments


def _joined_moments(a: Column, b: Column) -> Column:
    """Moments of two sets of rows together, from the moments of each."""
    n = a["n"] + b["n"]
    dx, dy, weight = b["mx"] - a["mx"], b["my"] - a["my"], a["n"] * b["n"] / n
    both = [
        n, a["mx"] + dx * b["n"] / n, a["my"] + dy * b["n"] / n,
        a["sxx"] + b["sxx"] + dx * dx * weight, a["syy"] + b["syy"] + dy * dy * weight, a["sxy"] + b["sxy"] + dx * dy * weight,
    ]
    return F.struct(*[value.alias(name) for name, value in zip(MOMENTS, both)])


def correlation_matrix(df: DataFrame, cols: list[str], with_counts: bool = True) -> DataFrame:
    """a, b, [n,] r: pairwise-complete Pearson correlation for every ordered pair.

    Each task sums the moments of all pairs over its rows by matrix products and
    sends one small row per pair; no row is copied per pair.  Values that are
    null or not finite count as missing.  r is null when fewer than two complete
    rows exist or a column is constant on them.
    """
    numbers = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    schema = "i int, j int, " + ", ".join(f"{name} double" for name in [*MOMENTS, "x_low", "x_high", "y_low", "y_high"])
    nothing = F.struct(*[F.lit(0.0).alias(name) for name in MOMENTS])
    moments = numbers.mapInPandas(_pair_moments(len(cols)), schema).groupBy("i", "j").agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct(*MOMENTS))), nothing, _joined_moments).alias("m"),
        ((F.min("x_low") < F.max("x_high")) & (F.min("y_low") < F.max("y_high"))).alias("vary"),
    )
    names = F.array(*[F.lit(c) for c in cols])
    raw = F.try_divide(F.col("m.sxy"), F.sqrt(F.col("m.sxx")) * F.sqrt(F.col("m.syy")))
    r = F.when(
        F.col("vary"),
        F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))),
    )
    one = moments.select("i", "j", F.col("m.n").cast("long").alias("n"), r.alias("r"))
    # both directions of a pair from its one row, so that the rows are read once
    sides = F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j")))
    both = one.select(F.explode(F.array_distinct(sides)).alias("side"), "n", "r").select("side.*", "n", "r")
    # every pair appears, with n = 0 and a null r when no row has both values
    grid = df.sparkSession.createDataFrame([(i, j) for i in range(len(cols)) for j in range(len(cols))], "i int, j int")
    out = grid.join(both, on=["i", "j"], how="left").select(
        F.element_at(names, F.col("i") + 1).alias("a"),
        F.element_at(names, F.col("j") + 1).alias("b"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "r",
    )
    return out if with_counts else out.drop("n")


def equal_width_bin(value: Column, lo: float, hi: float, bins: int) -> Column:
    """0-based bin of [lo, hi] cut into ``bins`` equal parts, bin i = [lo + i w, lo + (i+1) w),
    the last also holding hi.  Edges use the same arithmetic as :func:`bin_edges`."""
    if bins <= 1 or hi <= lo:
        return F.lit(0)
    width = (hi - lo) / bins
    guess = F.floor((value - F.lit(lo)) / F.lit(width)).cast("long")
    lower = F.lit(lo) + guess.cast("double") * F.lit(width)
    upper = F.lit(lo) + (guess + 1).cast("double") * F.lit(width)
    fixed = F.when(value < lower, guess - 1).when(value >= upper, guess + 1).otherwise(guess)
    return F.greatest(F.lit(0), F.least(F.lit(bins - 1), fixed)).cast("int")


def bin_edges(lo: float, hi: float, bins: int) -> list[tuple[float, float]]:
    if bins <= 1 or hi <= lo:
        return [(lo, hi)]
    width = (hi - lo) / bins
    return [(lo + i * width, lo + (i + 1) * width) for i in range(bins)]


def _ranges_from_counts(counted: DataFrame) -> dict[str, tuple[int, float, float]]:
    rows = counted.groupBy("column").agg(F.sum("n").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    return {r["column"]: (int(r["n"]), float(r["lo"]), float(r["hi"])) for r in rows}


def histogram_from_counts(counted: DataFrame, cols: list[str], bins_for: dict[str, int] | int) -> DataFrame:
    """column, bin, lower, upper, count from distinct-value counts; empty bins included.

    A constant column gets one bin [v - 0.5, v + 0.5]."""
    spark = counted.sparkSession
    ranges = _ranges_from_counts(counted)
    bin_expr = None
    plan = []
    for c in cols:
        if c not in ranges:
            continue
        _, lo, hi = ranges[c]
        nb = bins_for if isinstance(bins_for, int) else bins_for[c]
        if hi <= lo:
            nb, edges = 1, [(lo - 0.5, lo + 0.5)]
        else:
            edges = bin_edges(lo, hi, nb)
        expr = equal_width_bin(F.col("value"), lo, hi, nb)
        bin_expr = F.when(F.col("column") == c, expr) if bin_expr is None else bin_expr.when(F.col("column") == c, expr)
        plan += [(c, i, e[0], e[1]) for i, e in enumerate(edges)]
    schema = "column string, bin int, lower double, upper double"
    # one row per column and bin: bounded by the bin counts, never by the rows
    frame = spark.createDataFrame(plan, schema) if plan else spark.createDataFrame([], schema)
    if bin_expr is None:
        return frame.withColumn("count", F.lit(0).cast("long"))
    binned = counted.withColumn("bin", bin_expr.cast("int")).groupBy("column", "bin").agg(F.sum("n").alias("count"))
    return frame.join(binned, on=["column", "bin"], how="left").select(
        "column", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def histogram(df: DataFrame, cols: list[str], bins_for: dict[str, int] | int) -> DataFrame:
    """column, bin, lower, upper, count over non-null values; empty bins included."""
    return histogram_from_counts(column_value_counts(df, cols), cols, bins_for)


def auto_bin_counts_from_counts(counted: DataFrame, cols: list[str]) -> dict[str, int]:
    """numpy's 'auto' bin count per column: width = min(Sturges, max(FD, sqrt rule / 2)),
    at least 1 for integer data; bins = ceil(range / width), at least 1."""
    q = quantiles_from_counts(counted, ["column"], [0.25, 0.75], names=["q1", "q3"]).collect()
    quart = {r["column"]: (r["q1"], r["q3"]) for r in q}
    out = {}
    for c, (n, lo, hi) in _ranges_from_counts(counted).items():
        rng = hi - lo
        if rng <= 0:
            out[c] = 1
            continue
        q1, q3 = quart[c]
        sturges = rng / (math.log2(n) + 1.0)
        fd = 2.0 * (q3 - q1) / (n ** (1.0 / 3.0))
        sqrt_rule = rng / math.sqrt(n)
        width = max(min(sturges, max(fd, sqrt_rule / 2.0)), 1.0)
        out[c] = max(1, int(math.ceil(rng / width)))
    return out


def auto_bin_histogram(df: DataFrame, cols: list[str]) -> DataFrame:
    """Histograms with numpy's automatic bin count, from one scan of ``df``."""
    counted = column_value_counts(df, cols)
    return histogram_from_counts(counted, cols, auto_bin_counts_from_counts(counted, cols))


def _fences_from_counts(counted: DataFrame, whis: float) -> DataFrame:
    q = quantiles_from_counts(counted, ["column"], [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column", "q1", "median", "q3",
        (F.col("q1") - F.lit(whis) * iqr).alias("low"),
        (F.col("q3") + F.lit(whis) * iqr).alias("high"),
    )


def box_fences(df: DataFrame, cols: list[str], whis: float = 1.5) -> DataFrame:
    """column, q1, median, q3, low, high fences."""
    return _fences_from_counts(column_value_counts(df, cols), whis)


def box_stats(df: DataFrame, cols: list[str], whis: float = 1.5) -> DataFrame:
    """column, q1, median, q3, lower_whisker, upper_whisker, outliers (one scan of ``df``)."""
    counted = column_value_counts(df, cols)
    fences = _fences_from_counts(counted, whis)
    # one row per column: bounded, safe to broadcast
    values = counted.join(F.broadcast(fences.select("column", "low", "high")), on="column")
    extremes = values.groupBy("column").agg(
        F.min(F.when(F.col("value") >= F.col("low"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("high"), F.col("value"))).alias("upper_whisker"),
        F.sum(F.when((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")), F.col("n")).otherwise(0)).cast("long").alias("outliers"),
    )
    return fences.join(extremes, on="column").select("column", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def outlier_rows(df: DataFrame, cols: list[str], key: str = "id", whis: float = 1.5) -> DataFrame:
    """key, column, value, side: every value strictly outside its column's fences."""
    fences = box_fences(df, cols, whis).select("column", "low", "high")
    stacked = df.select(
        key,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("_kv"),
    ).select(key, "_kv.column", "_kv.value").where(F.col("value").isNotNull())
    joined = stacked.join(F.broadcast(fences), on="column")
    side = F.when(F.col("value") < F.col("low"), F.lit("low")).when(F.col("value") > F.col("high"), F.lit("high"))
    return joined.select(key, "column", "value", side.alias("side")).where(F.col("side").isNotNull())


def pair_density(df: DataFrame, cols: list[str], by: str, bins: int = 20) -> DataFrame:
    """a, b, label, bin_a, bin_b, n: 2-D counts on an equal-width grid per class, non-empty cells."""
    labelled = df.where(F.col(by).isNotNull())
    agg = labelled.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols], *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).collect()[0]
    ranges = {c: (0, agg[f"lo_{c}"], agg[f"hi_{c}"]) for c in cols if agg[f"lo_{c}"] is not None}
    binned = {}
    for c in cols:
        if c in ranges:
            _, lo, hi = ranges[c]
            binned[c] = equal_width_bin(F.col(c).cast("double"), lo, hi, bins)
        else:
            binned[c] = F.lit(None).cast("int")
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            pairs.append(
                F.when(
                    F.col(a).isNotNull() & F.col(b).isNotNull(),
                    F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), binned[a].alias("bin_a"), binned[b].alias("bin_b")),
                )
            )
    cells = labelled.select(F.col(by).cast("int").alias("label"), F.explode(F.array_compact(F.array(*pairs))).alias("_p"))
    return cells.groupBy("_p.a", "_p.b", "label", "_p.bin_a", "_p.bin_b").agg(F.count(F.lit(1)).alias("n")).select(
        "a", "b", "label", F.col("bin_a").cast("int"), F.col("bin_b").cast("int"), F.col("n").cast("long")
    )


def class_density(df: DataFrame, cols: list[str], by: str, grid: int = 200) -> DataFrame:
    """column, label, point, x, density: Gaussian kernel density per class, weighted by class share.

    Bandwidth per class is Scott's rule, h = s * n^(-1/5).  Values are first
    counted per distinct value (one scan), so each kernel term is evaluated
    once per distinct value and grid point, never per row.
    """
    labelled = df.where(F.col(by).isNotNull()).withColumn("label", F.col(by).cast("int"))
    counted = column_value_counts(labelled, cols, by=["label"])
    per_class = weighted_moments(counted, ["column", "label"]).select("column", "label", F.col("count").alias("n_c"), F.col("std").alias("s_c"))
    per_column = counted.groupBy("column").agg(F.sum("n").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    # a class without any value in a column has its rows, too
    classes = sorted(r["label"] for r in labelled.select("label").distinct().collect())
    every_class = per_column.withColumn("label", F.explode(F.array(*[F.lit(c) for c in classes]))) if classes else per_column.withColumn("label", F.lit(0))
    stats = every_class.join(per_class, on=["column", "label"], how="left").withColumn(
        "h", F.col("s_c") * F.pow(F.col("n_c").cast("double"), F.lit(-0.2))
    )
    grid_points = stats.select(
        "column", "label", "n_c", "n", "h", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"),
    ).withColumn("x", F.col("lo") + F.col("point").cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(grid - 1)))
    # the grid is bounded by columns x classes x grid points, so it is broadcast
    terms = counted.select("column", "label", "value", F.col("n").alias("k")).join(
        F.broadcast(grid_points.select("column", "label", "point", "x", "h")), on=["column", "label"]
    )
    z = (F.col("x") - F.col("value")) / F.col("h")
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    sums = terms.where(F.col("h") > 0).groupBy("column", "label", "point").agg(F.sum(F.col("k") * phi).alias("_s"))
    out = grid_points.join(sums, on=["column", "label", "point"], how="left")
    density = F.when(
        (F.col("n_c") >= 2) & (F.col("h") > 0),
        (F.col("n_c") / F.col("n")) * F.coalesce(F.col("_s"), F.lit(0.0)) / (F.col("n_c") * F.col("h")),
    )
    return out.select("column", F.col("label").cast("int"), F.col("point").cast("int"), "x", density.alias("density"))
