"""The histogram booster keeps its settings, and the Newton fits reach their optimum."""

from __future__ import annotations

import numpy as np
import pytest

from punctual.operators.boosting import BoostedTrees, boost, fit_boosted, grow_forest
from punctual.operators.logistic import fit_logistic
from punctual.operators.models import PRESETS


def data(n: int = 600, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n, 10))
    return x, (x[:, 0] * x[:, 1] + x[:, 2] + draw.normal(size=n) * 0.3 > 0).astype(float)


def shape(trees: BoostedTrees) -> list[tuple[int, set[int]]]:
    """For each tree the leaves that its root reaches, and the features that split on the way."""
    found = []
    for feature, left, right in zip(trees.feature, trees.left, trees.right):
        todo, n, used = [0], 0, set()
        while todo:
            node = todo.pop()
            if left[node] == node:
                n += 1
            else:
                used.add(int(feature[node]))
                todo += [left[node], right[node]]
        found.append((n, used))
    return found


def test_learns_an_interaction_and_repeats_itself():
    x, y = data(2000)
    trees = boost(x, y, rounds=80, rate=0.1, depth=4, rows=0.8, cols=0.8)
    fresh, truth = data(seed=1)
    assert ((trees.margins(fresh) > 0) == truth).mean() > 0.85
    again = boost(x, y, rounds=80, rate=0.1, depth=4, rows=0.8, cols=0.8)
    assert again.to_json() == trees.to_json()
    assert np.array_equal(BoostedTrees.from_json(trees.to_json()).margins(fresh), trees.margins(fresh))


def test_rows_reach_the_leaves_that_the_thresholds_name():
    x, y = data(700)
    x[::50, 3] = np.nan
    for trees in (boost(x, y, rounds=40, rate=0.1, depth=6, leaves=9), grow_forest(x, y, 5, max_depth=10, min_leaf=1), boost(x, np.ones(700), 2, 0.1, 3)):
        expected = np.full(len(x), trees.base)
        for feature, threshold, left, right, value in zip(trees.feature, trees.threshold, trees.left, trees.right, trees.value):
            for i, row in enumerate(x):
                node = 0
                while left[node] != node:
                    node = right[node] if row[feature[node]] > threshold[node] else left[node]
                expected[i] += value[node]
        assert np.array_equal(trees.margins(x), expected)


def test_every_tree_is_shrunk_and_keeps_its_budgets():
    x, y = data()
    slow, fast = (boost(x, y, rounds=1, rate=r, depth=3) for r in (0.05, 0.5))
    assert np.allclose((fast.margins(x) - fast.base), 10 * (slow.margins(x) - slow.base))
    assert max(n for n, _ in shape(boost(x, y, rounds=20, rate=0.1, depth=6, leaves=20))) == 20
    assert max(n for n, _ in shape(boost(x, y, rounds=20, rate=0.1, depth=2))) == 4
    few = shape(boost(x, y, rounds=20, rate=0.1, depth=6, cols=0.3))
    assert all(len(used) <= 3 for _, used in few) and len(set().union(*[used for _, used in few])) > 3


def test_one_class_and_constant_features():
    x = np.ones((30, 2))
    assert (boost(x, np.ones(30), rounds=3, rate=0.1, depth=2).margins(x) > 5).all()


@pytest.fixture(scope="module")
def rows(spark):
    x, y = data()
    return spark.createDataFrame([(v.tolist(), int(c)) for v, c in zip(x, y)], "features array<double>, label int")


def test_the_fit_does_not_depend_on_partitioning(rows):
    params = {**PRESETS["A"]["gbt_leaf_budget"], "rounds": 5}
    assert fit_boosted(rows.repartition(1), params).to_json() == fit_boosted(rows.repartition(7), params).to_json()
    assert fit_boosted(rows, params, rows=200).feature.shape[0] == 5


def test_squared_hinge_reaches_a_flat_point(rows):
    x, y = data()
    model = fit_logistic(rows, 0.5, 10, loss="squared_hinge")
    sign = 2 * y - 1
    short = np.maximum(1 - sign * (x @ model.coefficients + model.intercept), 0)
    slope = -2 * (sign * short) @ x / len(x) + model.coefficients / (0.5 * len(x))
    assert np.abs(slope).max() < 1e-8
