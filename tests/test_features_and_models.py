"""Feature goldens, the logistic-regression optimum, naive Bayes, Platt scaling, bundles."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.functions import features as feat
from punctual.operators.calibration import fit_platt
from punctual.operators.models import PRESETS, fit_spark_model
from punctual.operators.training_table import FeatureState, fit_medians, prepare_features, split_valid_rows
from punctual.sources.tables import SHIPMENTS_SCHEMA
from tests.test_streaming import DOMAINS

# Shipments rows whose fourth and fifth leave the form's domains to hit each zero denominator;
# the last row repeats the fifth.
GOLDEN_ROWS = [
    (1, "A", "Flight", 4, 3, 200, 3, "low", "M", 10, 4000, 1),
    (2, "B", "Road", 2, 1, 100, 4, "medium", "F", 50, 1000, 1),
    (3, "F", "Ship", 6, 5, 300, 2, "high", "F", 3, 2000, 0),
    (4, "C", "Ship", 3, 2, 150, 5, "low", "M", 15, 0, 0),
    (5, "D", "Ship", 5, 4, 0, -1, "high", "M", 5, 5000, 1),
    (5, "D", "Ship", 5, 4, 0, -1, "high", "M", 5, 5000, 1),
]
# id -> importance code, gender code, F1..F5
GOLDEN = {
    1: (1, 1, 0.05, 800000.0, 0.05, 1.0, 0.55),
    2: (2, 0, 0.1, 100000.0, 0.5, 0.4, 5.1),
    3: (0, 0, 0.15, 600000.0, 0.01, 2.0, 0.6),
    4: (1, 1, 0.075, 0.0, 0.1, 0.5, 1.2),
    5: (0, 1, 0.0, 0.0, 0.0, 0.75, 0.0),
}
LEVELS = {
    "warehouse_block": ["A", "B", "C", "D", "F"],
    "mode_of_shipment": ["Flight", "Road", "Ship"],
    "product_importance": ["high", "low", "medium"],
    "gender": ["F", "M"],
}


def test_feature_golden(spark):
    df = spark.createDataFrame(GOLDEN_ROWS, SHIPMENTS_SCHEMA).dropDuplicates()
    state = FeatureState(levels=LEVELS, medians=fit_medians(df))
    got = {r["id"]: r for r in prepare_features(df, state, keep=["id"]).collect()}
    assert len(got) == 5
    for i, (imp, gen, *derived) in GOLDEN.items():
        r = got[i]
        assert (r["product_importance"], r["gender"]) == (imp, gen)
        assert np.allclose([r[c] for c in feat.DERIVED_FEATURES], derived, rtol=1e-12, atol=1e-12)
    assert [got[1][c] for c in feat.FEATURE_ORDER[8:14]] == [0] * 6
    alone = prepare_features(df.where(F.col("id") == 2), state, keep=["id"]).collect()[0]
    assert (alone["warehouse_block_B"], alone["mode_of_shipment_Road"]) == (1, 1)


def _standardized_optimum(x, y, C):
    """Newton's method on mean log-loss + |w|^2 / (2 C n), intercept unpenalised."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    s = 2 * y - 1
    reg = np.ones(d + 1) / (C * n)
    reg[-1] = 0.0
    for _ in range(100):
        z = xb @ beta
        p = 1 / (1 + np.exp(-s * z))
        grad = -(xb.T @ (s * (1 - p))) / n + reg * beta
        w = p * (1 - p)
        hess = (xb.T * w) @ xb / n + np.diag(reg)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_logistic_regression_matches_the_unique_optimum(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 4)) * [1.0, 10.0, 100.0, 0.1] + [0, 5, 50, 1]
    y = (x[:, 0] + 0.05 * x[:, 2] + rng.normal(size=400) > 2.5).astype(int)
    rows = [(i, [float(v) for v in xi], int(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    train = spark.createDataFrame(rows, "id long, features array<double>, label int")
    fitted = fit_spark_model("logistic_regression", PRESETS["A"]["logistic_regression"], train)
    xs = (x - x.mean(axis=0)) / x.std(axis=0)
    want = _standardized_optimum(xs, y, 0.5)
    got = list(np.asarray(fitted.model.coefficients)) + [fitted.model.intercept]
    assert np.allclose(got, want, atol=1e-9)


def test_gaussian_naive_bayes_matches_closed_form(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)) * [1, 5, 0.5]
    y = (x[:, 0] + rng.normal(size=300) > 0).astype(int)
    rows = [(i, [float(v) for v in xi], int(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    train = spark.createDataFrame(rows, "id long, features array<double>, label int")
    fitted = fit_spark_model("gaussian_nb", {}, train)
    got = {r["id"]: r["score"] for r in fitted.score(train, keep=("id",)).collect()}
    eps = 1e-9 * x.var(axis=0).max()
    logp = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        ll = -0.5 * (np.log(2 * np.pi * var) + (x - mu) ** 2 / var).sum(axis=1) + np.log(len(xc) / len(x))
        logp.append(ll)
    p1 = 1 / (1 + np.exp(logp[0] - logp[1]))
    assert np.allclose([got[i] for i in range(300)], p1, atol=1e-9)


def test_platt_matches_direct_minimisation(spark):
    rng = np.random.default_rng(2)
    m = rng.normal(size=500)
    y = (m + rng.normal(size=500) * 0.8 > 0).astype(int)
    df = spark.createDataFrame([(1, float(a), int(b)) for a, b in zip(m, y)], "g int, margin double, label int")
    r = fit_platt(df, ["g"]).collect()[0]
    n_pos, n_neg = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))

    def obj(a, b):
        f = a * m + b
        return np.sum(np.logaddexp(0, f) - (1 - t) * f)

    a, b = r["a"], r["b"]
    base = obj(a, b)
    for da, db in ((1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)):
        assert obj(a + da, b + db) >= base - 1e-9
    one_class = spark.createDataFrame([(2, 0.5, 1), (2, 0.7, 1)], "g int, margin double, label int")
    assert fit_platt(one_class, ["g"]).collect()[0]["a"] is None


def test_a_split_reads_and_checks_the_shipments_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        calls.add(1)
        return value

    rows = spark.createDataFrame(GOLDEN_ROWS, SHIPMENTS_SCHEMA).withColumn("gender", counted("gender"))
    valid, _ = split_valid_rows(rows, DOMAINS)
    assert sorted(r["id"] for r in valid.collect()) == [1, 2, 3, 4, 5]
    # once for the rows, and once for the number of different rows of each id
    assert calls.value <= 2 * len(GOLDEN_ROWS)
