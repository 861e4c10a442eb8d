"""Bucketed running totals, exact quantiles, and stratified splits and folds."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from punctual.operators.quantiles import exact_quantiles, long_values
from punctual.operators.ranking import log_bucket, rank_within, running_totals
from punctual.operators.sampling import stratified_folds, stratified_split


def test_running_totals_equal_a_single_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), i, rng.uniform(-1e6, 1e6), rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k long, x double, w long")
    got = running_totals(df, ["g"], ["x", "k"], ["w"], log_bucket("x", 16))
    w = Window.partitionBy("g").orderBy("x", "k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before_w", F.coalesce(F.sum("w").over(w), F.lit(0)))
    a = sorted(tuple(r) for r in got.select("g", "k", "before_w").collect())
    b = sorted(tuple(r) for r in want.select("g", "k", "before_w").collect())
    assert a == b


def test_rank_within_descending_and_no_groups(spark):
    df = spark.createDataFrame([(i, float(i % 17)) for i in range(300)], "k long, x double")
    ranked = rank_within(df, [], ["x", "k"], log_bucket("x", 4)).collect()
    order = sorted(((r["x"], r["k"]) for r in ranked))
    assert [r["rank"] for r in sorted(ranked, key=lambda r: (r["x"], r["k"]))] == list(range(1, 301))
    assert len(order) == 300


def test_exact_quantiles_match_numpy_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    values = {"a": rng.integers(0, 20, 501).astype(float), "b": rng.normal(size=64), "c": np.array([5.0]), "d": np.array([1.0, 2.0, 3.0, 4.0])}
    rows = [(k, float(v)) for k, arr in values.items() for v in arr]
    df = spark.createDataFrame(rows, "column string, value double")
    got = {r["column"]: r for r in exact_quantiles(df, ["column"], [0.25, 0.5, 0.75], names=["q1", "q2", "q3"]).collect()}
    for k, arr in values.items():
        want = np.percentile(arr, [25, 50, 75])
        assert got[k]["count"] == len(arr)
        assert np.allclose([got[k]["q1"], got[k]["q2"], got[k]["q3"]], want, rtol=0, atol=1e-12)
    assert got["d"]["q2"] == 2.5


def test_long_values_leave_out_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2.0), (3.0, 4.0)], "a double, b double")
    assert sorted(tuple(r) for r in long_values(df, ["a", "b"]).collect()) == [("a", 1.0), ("a", 3.0), ("b", 2.0), ("b", 4.0)]


def _split_counts(rows):
    out = {}
    for r in rows:
        out.setdefault((r["label"], r["split"]), 0)
        out[(r["label"], r["split"])] += 1
    return out


def test_stratified_split_exact_shares_and_partition_independence(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(1, 1238)]
    df = spark.createDataFrame(rows, "id long, label int")
    a = {r["id"]: r["split"] for r in stratified_split(df.repartition(3)).collect()}
    b = {r["id"]: r["split"] for r in stratified_split(df.repartition(17).orderBy(F.rand(5))).collect()}
    assert a == b
    counts = _split_counts(stratified_split(df).collect())
    for label in (0, 1):
        n = sum(v for (lab, _), v in counts.items() if lab == label)
        test = int(np.floor(0.2 * n + 0.5))
        val = int(np.floor(0.2 * (n - test) + 0.5))
        assert counts[(label, "test")] == test
        assert counts[(label, "validation")] == val
        assert counts[(label, "train")] == n - test - val
    other = {r["id"]: r["split"] for r in stratified_split(df, seed=7).collect()}
    assert other != a


def test_folds_keep_class_sizes_within_one(spark):
    rows = [(i, int(i % 4 == 0)) for i in range(1, 503)]
    df = spark.createDataFrame(rows, "id long, label int")
    for k, shuffle in ((10, True), (5, False)):
        got = stratified_folds(df, k, shuffle=shuffle).collect()
        for label in (0, 1):
            sizes = [sum(1 for r in got if r["label"] == label and r["fold"] == f) for f in range(k)]
            assert max(sizes) - min(sizes) <= 1
            if not shuffle:
                ids = sorted((r["id"], r["fold"]) for r in got if r["label"] == label)
                folds = [f for _, f in ids]
                assert folds == sorted(folds)
                assert sizes == sorted(sizes, reverse=True)
