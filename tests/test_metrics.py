"""Evaluation goldens: published scores from recovered confusion counts, tied-score ROC, decisions."""

from __future__ import annotations

import math

import pytest
from punctual.operators import metrics as M
from pyspark.sql import functions as F

# Confusion counts that reproduce the published validation scores (TP, FP, FN, TN),
# with the published accuracy, precision, recall and F1.
PUBLISHED = {
    "XGBoost": ((1000, 8, 50, 702), (0.967, 0.9921, 0.9524, 0.9718)),
    "LightGBM": ((878, 25, 172, 685), (0.8881, 0.9723, 0.8362, 0.8991)),
    "CatBoost": ((849, 17, 201, 693), (0.8761, 0.9804, 0.8086, 0.8862)),
    "Random Forest": ((614, 1, 436, 709), (0.7517, 0.9984, 0.5848, 0.7375)),
    "KNN": ((775, 182, 275, 528), (0.7403, 0.8098, 0.7381, 0.7723)),
    "Decision Tree": ((603, 81, 447, 629), (0.7, 0.8816, 0.5743, 0.6955)),
    "Logistic Regression": ((699, 251, 351, 459), (0.658, 0.7358, 0.6657, 0.699)),
    "Naive Bayes": ((582, 115, 468, 595), (0.6687, 0.835, 0.5543, 0.6663)),
    "SVM": ((831, 480, 219, 230), (0.6028, 0.6339, 0.7914, 0.7039)),
}


def _expand(model, tp, fp, fn, tn):
    return [(model, 1, 1)] * tp + [(model, 0, 1)] * fp + [(model, 1, 0)] * fn + [(model, 0, 0)] * tn


def test_binary_metrics_reproduce_published_scores(spark):
    rows = [r for m, (c, _) in PUBLISHED.items() for r in _expand(m, *c)]
    df = spark.createDataFrame(rows, "model string, label int, prediction int")
    got = {r["model"]: r for r in M.binary_metrics(df, ["model"]).collect()}
    for model, (_, published) in PUBLISHED.items():
        r = got[model]
        for name, want in zip(("accuracy", "precision", "recall", "f1"), published):
            assert abs(r[name] - want) <= 1e-4 + 1e-12, (model, name, r[name], want)


def test_empty_denominators_give_zero(spark):
    df = spark.createDataFrame([("m", 0, 0), ("m", 0, 0)], "model string, label int, prediction int")
    r = M.binary_metrics(df, ["model"]).collect()[0]
    assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == (0.0, 0.0, 0.0, 1.0)


TIED = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.7), (0, 0.6), (0, 0.2)]


def _scored(spark, rows=TIED):
    return spark.createDataFrame([("g", lab, s) for lab, s in rows], "g string, label int, score double")


def test_auc_counts_ties_half(spark):
    r = M.roc_auc(_scored(spark), ["g"]).collect()[0]
    assert (r["positives"], r["negatives"]) == (3, 3)
    assert math.isclose(r["roc_auc"], 5 / 6)
    b = M.binned_roc_auc(_scored(spark), ["g"]).collect()[0]
    assert abs(b["roc_auc"] - 5 / 6) <= 0.005


def test_roc_curve_drops_redundant_points(spark):
    pts = sorted((r["point"], r["fpr"], r["tpr"]) for r in M.roc_curve(_scored(spark), ["g"]).collect())
    want = [(0, 0.0, 0.0), (1, 0.0, 1 / 3), (2, 1 / 3, 2 / 3), (3, 1 / 3, 1.0), (4, 1.0, 1.0)]
    assert len(pts) == len(want)
    for a, b in zip(pts, want):
        assert a[0] == b[0] and math.isclose(a[1], b[1]) and math.isclose(a[2], b[2])


def test_auc_is_null_without_both_classes(spark):
    r = M.roc_auc(_scored(spark, [(1, 0.3), (1, 0.4)]), ["g"]).collect()[0]
    assert r["roc_auc"] is None


def test_classification_report_averages(spark):
    rows = _expand("m", 3, 1, 2, 4)
    df = spark.createDataFrame(rows, "model string, label int, prediction int")
    rep = {r["row"]: r for r in M.classification_report(df, ["model"]).collect()}
    p1, r1 = 3 / 4, 3 / 5
    p0, r0 = 4 / 6, 4 / 5
    assert math.isclose(rep["1"]["precision"], p1) and math.isclose(rep["0"]["recall"], r0)
    assert rep["accuracy"]["precision"] is None and math.isclose(rep["accuracy"]["f1"], 7 / 10)
    assert math.isclose(rep["macro avg"]["precision"], (p0 + p1) / 2)
    assert math.isclose(rep["weighted avg"]["recall"], (r0 * 5 + r1 * 5) / 10)
    assert rep["weighted avg"]["support"] == 10


def test_roc_auc_has_each_row_scored_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        calls.add(1)
        return None if i == 7 else (i % 10) / 10

    rows = spark.range(100).select(F.lit("m").alias("model"), (F.col("id") % 2).alias("label"), score("id").alias("score"))
    found = M.roc_auc(rows, ["model"]).collect()
    assert [(r["positives"], r["negatives"]) for r in found] == [(49, 50)]
    assert calls.value == 100
