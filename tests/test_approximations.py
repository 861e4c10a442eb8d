"""Jobs without reference SQL: histograms and densities against numpy, approximate
sketches and searches against their exact counterparts and stated error bounds."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.operators.profile import class_density
from punctual.operators.neighbors import knn_search
from punctual.plans import logs, profiling
from punctual.plans.common import prepared_training
from punctual.sources.tables import NUMERIC_INPUTS
from tests.conftest import data_dir

SETS = ["sf0.001", "odd"]


def _column(folder, table, col):
    con = duckdb.connect()
    return np.array([r[0] for r in con.execute(f"SELECT {col} FROM '{folder}/{table}.parquet' WHERE {col} IS NOT NULL").fetchall()], dtype=float)


def _check_histogram(rows, values, bins):
    rows = sorted(rows, key=lambda r: r["bin"])
    assert [r["bin"] for r in rows] == list(range(bins))
    assert sum(r["count"] for r in rows) == len(values)
    lo, hi = values.min(), values.max()
    if hi == lo:
        assert rows[0]["lower"] == lo - 0.5 and rows[0]["upper"] == lo + 0.5
        return
    edges = np.array([r["lower"] for r in rows] + [rows[-1]["upper"]])
    assert math.isclose(edges[0], lo) and math.isclose(edges[-1], hi)
    want, _ = np.histogram(values, bins=edges)
    assert [r["count"] for r in rows] == list(want)


@pytest.mark.parametrize("tables", SETS)
def test_auto_bin_histograms_follow_numpy(spark, tables):
    folder = data_dir(tables)
    got = profiling.auto_bin_histograms(spark, folder).collect()
    for c in NUMERIC_INPUTS:
        v = _column(folder, "shipments", c)
        rows = [r for r in got if r["column"] == c]
        # integer input: numpy keeps the automatic bin width at 1 or more
        want_bins = len(np.histogram_bin_edges(v.astype(np.int64), bins="auto")) - 1
        assert len(rows) == want_bins, c
        _check_histogram(rows, v, want_bins)


def test_class_density_curves_follow_the_formula(spark):
    folder = data_dir("sf0.001")
    got = profiling.class_density_curves(spark, folder).collect()
    con = duckdb.connect()
    rows = con.execute(f"SELECT discount_offered, reached_on_time FROM '{folder}/shipments.parquet' WHERE reached_on_time IS NOT NULL").fetchall()
    vals = np.array([r[0] for r in rows if r[0] is not None], dtype=float)
    labs = np.array([r[1] for r in rows if r[0] is not None])
    x = vals.min() + np.arange(200) * (vals.max() - vals.min()) / 199
    for c in (0, 1):
        vc = vals[labs == c]
        h = vc.std(ddof=1) * len(vc) ** (-0.2)
        want = (len(vc) / len(vals)) * np.exp(-0.5 * ((x[:, None] - vc[None, :]) / h) ** 2).sum(axis=1) / (len(vc) * h * math.sqrt(2 * math.pi))
        mine = sorted((r["point"], r["density"]) for r in got if r["column"] == "discount_offered" and r["label"] == c)
        assert np.allclose([d for _, d in mine], want, rtol=1e-9, atol=1e-15)


@pytest.mark.parametrize("tables", SETS)
def test_binned_auc_within_bound(spark, tables):
    folder = data_dir(tables)
    exact = {(r["version_id"], r["evaluation"]): r for r in logs.roc_auc(spark, folder).collect()}
    for r in logs.binned_roc_auc(spark, folder).collect():
        e = exact[(r["version_id"], r["evaluation"])]
        assert (r["positives"], r["negatives"]) == (e["positives"], e["negatives"])
        if e["roc_auc"] is None:
            assert r["roc_auc"] is None
        else:
            assert abs(r["roc_auc"] - e["roc_auc"]) <= 0.005


def test_approximate_neighbours_recall_on_training_rows(spark):
    prepared = prepared_training(spark, data_dir("sf0.001"))
    refs = prepared.part("train").select(F.col("id").alias("rid"), "features", F.col("label").alias("rlabel"))
    queries = prepared.part("validation").select(F.col("id").alias("qid"), "features")
    exact, approx = {}, {}
    for r in knn_search(queries, refs, 9, exact=True).collect():
        exact.setdefault(r["qid"], set()).add(r["rid"])
    for r in knn_search(queries, refs, 9, exact=False, min_probe_rows=256).collect():
        approx.setdefault(r["qid"], set()).add(r["rid"])
    recall = np.mean([len(approx.get(q, set()) & s) / 9 for q, s in exact.items()])
    assert recall >= 0.9


def test_a_class_without_values_still_has_its_curve(spark):
    df = spark.createDataFrame([(1, 2.0, 1.0), (1, 3.0, 2.0), (0, None, 4.0), (0, None, 5.0)], "label int, a double, b double")
    got = class_density(df, ["a", "b"], "label", grid=5).collect()
    assert len(got) == 2 * 2 * 5
    assert all((r["density"] is None) == (r["column"] == "a" and r["label"] == 0) for r in got)
