"""Laws of the fitted classifiers on real training rows."""

from __future__ import annotations

import os
import tempfile
from fractions import Fraction

from pyspark.sql import functions as F

from punctual.operators import models
from punctual.operators.models import PRESETS, RandomForestClassifier, forest_arrays, in_fixed_order, random_forest, vectors
from punctual.operators.suite import fit_model, fit_rbf_svm
from punctual.plans.common import prepared_training
from tests.conftest import data_dir


def _rows(spark):
    p = prepared_training(spark, data_dir("sf0.001"))
    return p.part("train"), p.part("validation")


def test_tree_probabilities_are_leaf_shares(spark):
    train, val = _rows(spark)
    tree = fit_model("decision_tree", PRESETS["A"]["decision_tree"], train)
    probs = [r["score"] for r in tree.score(val, keep=("id",)).collect()]
    assert len(set(probs)) <= 256
    n = train.count()
    for p in set(probs):
        # a share of a leaf's rows: an exact fraction whose denominator divides some leaf size <= n
        f = Fraction(p).limit_denominator(n)
        assert abs(float(f) - p) < 1e-12 and f.denominator <= n


def test_forest_and_boosting_are_bounded_and_reproducible(spark):
    train, val = _rows(spark)
    forest = fit_model("random_forest", dict(PRESETS["A"]["random_forest"], trees=20), train)
    assert all(0 <= r["score"] <= 1 for r in forest.score(val, keep=("id",)).collect())
    params = dict(PRESETS["A"]["gbt_sampled"], rounds=10)
    a = {r["id"]: r["score"] for r in fit_model("gbt_sampled", params, train).score(val, keep=("id",)).collect()}
    b = {r["id"]: r["score"] for r in fit_model("gbt_sampled", params, train).score(val, keep=("id",)).collect()}
    assert a == b
    assert all(0 <= v <= 1 for v in a.values())


def test_svm_predictions_follow_the_margin(spark):
    train, val = _rows(spark)
    svm = fit_model("linear_svm", dict(PRESETS["C"]["linear_svm"], max_iter=200), train)
    rows = svm.score(val, keep=("id",)).collect()
    assert all(r["prediction"] == (1 if r["score"] > 0 else 0) for r in rows)
    kernel = fit_rbf_svm(train, max_iter=30)
    margins = kernel.margins(val, ("id",))
    scored = sorted((r["margin"], r["score"]) for r in margins.withColumn("score", kernel.probability(F.col("margin"))).collect())
    assert kernel.platt_a < 0
    assert all(p1 <= p2 for (_, p1), (_, p2) in zip(scored, scored[1:]))


def test_the_kernel_fit_stores_rows_only_as_wide_as_they_come(spark, monkeypatch):
    train, _ = _rows(spark)
    width, stored, persist = len(train.first()["features"]), [], type(train).persist
    monkeypatch.setattr(type(train), "persist", lambda df, *level: stored.append(df) or persist(df, *level))
    fit_rbf_svm(train, max_iter=5, width=width)
    widths = [df.agg(F.max(F.size("features"))).first()[0] for df in stored if "features" in df.columns]
    assert widths and set(widths) == {width}


def test_a_forest_keeps_the_rows_places_and_grows_the_same_trees(spark):
    train, _ = _rows(spark)
    rows, forest = vectors(in_fixed_order(train)), random_forest(10, 5, 5, 19)
    assert forest.getCacheNodeIds()
    assert forest.fit(rows).toDebugString.split("\n")[1:] == forest.copy().setCacheNodeIds(False).fit(rows).toDebugString.split("\n")[1:]


def test_a_forest_as_arrays_gives_the_probabilities_and_importances_of_spark_ml(spark):
    train, val = _rows(spark)
    forest = random_forest(12, 6, 5, 19).fit(vectors(in_fixed_order(train)))
    arrays = forest_arrays(forest, spark)
    both = forest.transform(vectors(val)).select(models.vector_to_array("probability")[1].alias("a"), arrays.probability().alias("b")).collect()
    assert len({r["a"] for r in both}) > 10 and all(abs(r["a"] - r["b"]) < 1e-12 for r in both)
    assert all(abs(a - b) < 1e-12 for a, b in zip(forest.featureImportances.toArray(), arrays.importances))


def test_a_forest_of_many_rows_grows_few_trees_at_once(spark, monkeypatch):
    train, val = _rows(spark)
    grown, fit = [], RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, rows: grown.append(self.getNumTrees()) or fit(self, rows))
    monkeypatch.setattr(models, "ROWS_TIMES_TREES", 0, raising=False)
    forest = fit_model("random_forest", {"trees": 60, "max_depth": 4, "min_leaf": 5}, train)
    assert grown == [25, 25, 10]
    trees = [(f.tolist(), t.tolist()) for f, t in zip(forest.model.feature, forest.model.threshold)]
    assert len(trees) == 60 and all(trees.count(tree) == 1 for tree in trees)
    assert all(0 <= r["score"] <= 1 for r in forest.score(val, keep=("id",)).collect()) and abs(sum(forest.model.importances) - 1) < 1e-9
