"""Platt scaling: a sigmoid from classifier margins to probabilities.

p = 1 / (1 + exp(a m + b)) is fitted per group by Newton's method on the
cross-entropy against Platt's smoothed targets, t = (N+ + 1) / (N+ + 2) for
positives and 1 / (N- + 2) for negatives.  Each Newton iteration is one
grouped aggregation over all rows (gradient, Hessian and objective for every
group at once) plus one for the line search; only two numbers per group
travel to the driver, never the rows.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = [0.5**i for i in range(12)]


def _softplus(f: Column) -> Column:
    return F.log1p(F.exp(-F.abs(f))) + F.greatest(f, F.lit(0.0))


def _params_frame(spark, groups: list[str], params: dict[tuple, tuple[float, float]], schema_types: dict[str, str]) -> DataFrame:
    fields = ", ".join([f"`{g}` {schema_types[g]}" for g in groups] + ["a double", "b double"])
    rows = [tuple(k) + v for k, v in params.items()]
    return spark.createDataFrame(rows, fields)


def fit_platt(rows: DataFrame, groups: list[str], max_iter: int = 100, tol: float = 1e-9) -> DataFrame:
    """groups..., rows, a, b from (groups..., margin, label) rows; null a, b without both classes."""
    spark = rows.sparkSession
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    counts = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
        F.count_if(F.col("label") == 0).alias("n_neg"),
    )
    info = {tuple(r[g] for g in groups): (int(r["rows"]), int(r["n_pos"]), int(r["n_neg"])) for r in counts.collect()}
    fit_keys = [k for k, (_, p, n) in info.items() if p > 0 and n > 0]
    params = {k: (0.0, math.log((info[k][2] + 1.0) / (info[k][1] + 1.0))) for k in fit_keys}
    if fit_keys:
        targets = rows.join(F.broadcast(counts), on=groups).select(
            *groups,
            F.col("margin").cast("double").alias("m"),
            F.when(F.col("label") == 1, (F.col("n_pos") + 1.0) / (F.col("n_pos") + 2.0))
            .otherwise(1.0 / (F.col("n_neg") + 2.0))
            .alias("t"),
        )
        targets = targets.persist(StorageLevel.MEMORY_AND_DISK)
        active = set(fit_keys)
        for _ in range(max_iter):
            if not active:
                break
            pf = _params_frame(spark, groups, {k: params[k] for k in active}, types)
            cur = targets.join(F.broadcast(pf), on=groups)
            f = F.col("a") * F.col("m") + F.col("b")
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(f))
            d = F.col("t") - p
            h = p * (F.lit(1.0) - p)
            stats = cur.groupBy(*groups).agg(
                F.sum(d * F.col("m")).alias("ga"),
                F.sum(d).alias("gb"),
                F.sum(h * F.col("m") * F.col("m")).alias("haa"),
                F.sum(h * F.col("m")).alias("hab"),
                F.sum(h).alias("hbb"),
                F.sum(_softplus(f) - (F.lit(1.0) - F.col("t")) * f).alias("obj"),
            ).collect()
            steps = {}
            for r in stats:
                k = tuple(r[g] for g in groups)
                ga, gb = r["ga"], r["gb"]
                if abs(ga) < 1e-10 and abs(gb) < 1e-10:
                    active.discard(k)
                    continue
                haa, hab, hbb = r["haa"] + 1e-12, r["hab"], r["hbb"] + 1e-12
                det = haa * hbb - hab * hab
                if det <= 0:
                    active.discard(k)
                    continue
                da = -(hbb * ga - hab * gb) / det
                db = -(-hab * ga + haa * gb) / det
                steps[k] = (da, db, r["obj"], ga * da + gb * db)
            if not steps:
                break
            cand = {}
            for k, (da, db, _, _) in steps.items():
                a0, b0 = params[k]
                cand[k] = (a0, b0, da, db)
            cf = spark.createDataFrame(
                [tuple(k) + v for k, v in cand.items()],
                ", ".join([f"`{g}` {types[g]}" for g in groups] + ["a0 double", "b0 double", "da double", "db double"]),
            )
            trial = targets.join(F.broadcast(cf), on=groups)
            objs = []
            for i, s in enumerate(_STEPS):
                fs = (F.col("a0") + F.lit(s) * F.col("da")) * F.col("m") + (F.col("b0") + F.lit(s) * F.col("db"))
                objs.append(F.sum(_softplus(fs) - (F.lit(1.0) - F.col("t")) * fs).alias(f"o{i}"))
            trial_rows = trial.groupBy(*groups).agg(*objs).collect()
            for r in trial_rows:
                k = tuple(r[g] for g in groups)
                da, db, obj, slope = steps[k]
                a0, b0 = params[k]
                moved = False
                for i, s in enumerate(_STEPS):
                    if r[f"o{i}"] <= obj + 1e-4 * s * slope:
                        params[k] = (a0 + s * da, b0 + s * db)
                        moved = True
                        if max(abs(s * da), abs(s * db)) < tol * (1 + abs(a0) + abs(b0)):
                            active.discard(k)
                        break
                if not moved:
                    active.discard(k)
        targets.unpersist()
    out = []
    for k, (n, _, _) in info.items():
        a, b = params.get(k, (None, None))
        out.append(tuple(k) + (n, a, b))
    schema = ", ".join([f"`{g}` {types[g]}" for g in groups] + ["rows bigint", "a double", "b double"])
    return spark.createDataFrame(out, schema)
