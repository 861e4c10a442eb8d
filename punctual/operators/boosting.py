"""Boosted trees and random forests on histograms, one fit in one task.

Boosting is serial: each tree needs the one before it.  A cluster is therefore
used best by running many fits side by side (models, folds), each on a bounded
number of rows (operators.one_task), while scoring is distributed over all rows.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.operators.one_task import ROWS, fit_in_one_task

BINS = 64
LAMBDA = 1.0
# Few enough for their rows' bits to stay in a processor's cache.
TREES_AT_ONCE = 16


@dataclass
class BoostedTrees:
    """Trees as arrays padded to one width: a row goes right where its feature exceeds the threshold; leaves point at themselves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gains: list[float]
    averaged: bool = False

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Sum of all trees' outputs: the log-odds of class 1, or its share if ``averaged``."""
        total = np.full(len(x), self.base)
        inner = self.left != np.arange(self.left.shape[1])
        # a test is a feature and its threshold, here as one complex number
        tests, place = np.unique(self.feature[inner] + 1j * self.threshold[inner], return_inverse=True)
        number = np.zeros(inner.shape, np.int64)
        number[inner] = place
        passed = _as_bits(x[:, int(test.real)] > test.imag for test in tests)
        for start in range(0, len(inner), TREES_AT_ONCE):
            _add_leaves(total, passed, *(part[start : start + TREES_AT_ONCE] for part in (number, self.left, self.right, self.value)))
        return total

    def probability(self, col: str = "features") -> Column:
        @F.pandas_udf("double")
        def score(features: pd.Series) -> pd.Series:
            if features.empty:
                return pd.Series([], dtype="float64")
            margins = self.margins(np.stack(features.to_numpy()))
            return pd.Series(np.clip(margins, 0, 1) if self.averaged else 1 / (1 + np.exp(-margins)))

        return score(F.col(col))

    @property
    def importances(self) -> list[float]:
        total = sum(self.gains)
        return [g / total if total else 0.0 for g in self.gains]

    def to_json(self) -> str:
        return json.dumps({k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in vars(self).items()})

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        return cls(**{k: np.array(v) if k in ("feature", "threshold", "left", "right", "value") else v for k, v in json.loads(text).items()})


def _as_bits(tests: Iterable[np.ndarray]) -> np.ndarray:
    """For each test, a bit for every row that passes it, in words of 64 rows."""
    bits = [np.packbits(passed) for passed in tests]
    if not bits:
        return np.zeros((0, 0), np.uint64)
    table = np.zeros((len(bits), -(-len(bits[0]) // 8) * 8), np.uint8)
    for row, packed in zip(table, bits):
        row[: len(packed)] = packed
    return table.view(np.uint64)


def _add_leaves(total: np.ndarray, passed: np.ndarray, test: np.ndarray, left: np.ndarray, right: np.ndarray, value: np.ndarray) -> None:
    """Add to each row's total the values of the leaves it reaches, one tree after another.

    ``passed`` tells as bits which rows pass each test, and ``test`` which test sends rows of a node to the right.  All trees go
    down together, level by level, and one operation moves 64 rows.  Whether a row went right makes one digit of its leaf's
    number in the tree."""
    trees, width = left.shape
    inner = left != np.arange(width)
    tree, node = np.flatnonzero(inner[:, 0]), np.zeros(inner[:, 0].sum(), np.int64)
    path, leaves = np.zeros(left.shape, np.int64), [(np.flatnonzero(~inner[:, 0]), np.zeros((~inner[:, 0]).sum(), np.int64))]
    at, went = np.full((len(tree), passed.shape[1]), ~np.uint64(0)), []
    while len(tree):
        high = at & passed[test[tree, node]]
        first = np.flatnonzero(np.diff(tree, prepend=-1))
        went.append((tree[first], np.bitwise_or.reduceat(high, first, axis=0)))
        below, child = np.tile(tree, 2), np.concatenate([left[tree, node], right[tree, node]])
        path[below, child] = np.tile(2 * path[tree, node], 2) + np.repeat([0, 1], len(tree))
        ends = ~inner[below, child]
        leaves.append((below[ends], child[ends]))
        on = np.flatnonzero(~ends)
        on = on[np.argsort(below[on], kind="stable")]
        at, tree, node = np.concatenate([at ^ high, high])[on], below[on], child[on]
    depth = len(went)
    number = np.zeros((trees, len(total)), np.min_scalar_type((1 << depth) - 1))
    for level, (tree, bits) in enumerate(went):
        number[tree] |= np.unpackbits(bits.view(np.uint8), axis=1, count=len(total)).astype(number.dtype) << (depth - 1 - level)
    values = np.zeros((trees, 1 << depth))
    for level, (tree, leaf) in enumerate(leaves):
        values[tree, path[tree, leaf] << (depth - level)] = value[tree, leaf]
    for of_tree, leaf in zip(values, number):
        total += of_tree.take(leaf)


def _tree(
    codes: np.ndarray, seen: np.ndarray, g: np.ndarray, h: np.ndarray, columns: np.ndarray, depth: int, leaves: int,
    ridge: float = LAMBDA, least: float = 1, tries: int | None = None, draw: np.random.Generator | None = None,
):
    """Grow one tree on the ``seen`` rows, best split first; returns (feature, bin, left, right, value) of each node and the gains
    by feature.  ``codes`` holds each feature's bins together.

    Each side of a split holds at least ``least`` of ``h``; with ``tries``, every split chooses among that many drawn columns."""
    nodes: list[list] = []
    gains = np.zeros(len(codes))
    queue: list[tuple] = []

    def sums(rows: np.ndarray, level: int) -> np.ndarray:
        # a node that can't be split needs its total only, which any one column gives
        used, weights = columns if level < depth else columns[:1], (g[rows], h[rows])
        table = np.empty((2, len(used), BINS))
        for i, column in enumerate(used):
            bins = codes[column].take(rows)
            for k in range(2):
                table[k, i] = np.bincount(bins, weights[k], BINS)
        return table

    def add(rows: np.ndarray, level: int, table: np.ndarray) -> int:
        node, (total_g, total_h) = len(nodes), table[:, 0].sum(axis=1)
        nodes.append([0, BINS, node, node, -total_g / (total_h + ridge)])
        if level < depth:
            low_g, low_h = table.cumsum(axis=2)
            high_g, high_h = total_g - low_g, total_h - low_h
            allowed = (low_h >= least) & (high_h >= least)
            if tries:
                allowed[draw.permutation(len(columns))[tries:]] = False
            low_g, low_h, high_g, high_h = (np.where(allowed, part, 1) for part in (low_g, low_h, high_g, high_h))
            gain = low_g**2 / (low_h + ridge) + high_g**2 / (high_h + ridge) - total_g**2 / (total_h + ridge)
            gain = np.where(allowed, gain, 0)
            best = int(gain.argmax())
            if gain.flat[best] > 1e-9:
                heapq.heappush(queue, (-gain.flat[best], node, best, level, rows, table))
        return node

    add(seen, 0, sums(seen, 0))
    while queue and leaves > 1:
        gain, node, best, level, rows, table = heapq.heappop(queue)
        column, cut = divmod(best, BINS)
        high = codes[columns[column]].take(rows) > cut
        small, large = (rows[high], rows[~high]) if high.sum() * 2 < len(rows) else (rows[~high], rows[high])
        own = sums(small, level + 1)
        children = {id(small): add(small, level + 1, own), id(large): add(large, level + 1, table[:, : own.shape[1]] - own)}
        low, up = (large, small) if high.sum() * 2 < len(rows) else (small, large)
        nodes[node][:4] = [int(columns[column]), cut, children[id(low)], children[id(up)]]
        gains[columns[column]] -= gain
        leaves -= 1
    return nodes, gains


def boost(
    x: np.ndarray, y: np.ndarray, rounds: int, rate: float, depth: int, rows: float = 1.0, cols: float = 1.0, leaves: int | None = None, seed: int = 42,
    penalty: float = LAMBDA,
) -> BoostedTrees:
    """Log-loss boosting; ``rows`` and ``cols`` are the shares that each tree sees, ``leaves`` its largest number of leaves.

    ``penalty`` on the square of leaf values keeps them small where few rows speak for them."""
    n, width = x.shape
    draw = np.random.default_rng(seed)
    edges, codes = _binned(x)
    passed = _as_bits(column > cut for column in codes for cut in range(BINS))
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    margin = np.full(n, np.log(share / (1 - share)))
    base, trees, gains, everything = float(margin[0]), [], np.zeros(width), np.arange(n)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        seen = np.sort(draw.choice(n, max(1, round(rows * n)), replace=False)) if rows < 1 else everything
        columns = np.sort(draw.choice(width, max(1, round(cols * width)), replace=False))
        nodes, won = _tree(codes, seen, p - y, p * (1 - p), columns, depth, leaves or 1 << depth, penalty)
        feature, cut, left, right = (np.array([node[k] for node in nodes], np.int64) for k in range(4))
        value = rate * np.array([node[4] for node in nodes])
        _add_leaves(margin, passed, *(part[None] for part in (feature * BINS + cut, left, right, value)))
        trees.append((feature, _thresholds(edges, feature, cut), left, right, value))
        gains += won
    return BoostedTrees(base, *padded(trees), gains.tolist())


def grow_forest(x: np.ndarray, y: np.ndarray, trees: int, max_depth: int, min_leaf: int, seed: int = 42, whole: bool = False) -> BoostedTrees:
    """Gini trees on bootstrap samples, each split among the square root of all features; their leaf shares are averaged.

    With ``whole`` every tree sees each row once and every split all features, as a single decision tree does."""
    n, width = x.shape
    draw = np.random.default_rng(seed)
    edges, codes = _binned(x)
    grown, gains = [], np.zeros(width)
    for _ in range(trees):
        times = np.ones(n) if whole else np.bincount(draw.integers(n, size=n), minlength=n).astype(float)
        seen = np.flatnonzero(times)
        # least squares on 0/1 labels chooses the splits that Gini impurity chooses
        nodes, won = _tree(
            codes, seen, -(times * y), times, np.arange(width), max_depth, 1 << max_depth,
            ridge=0, least=min_leaf, tries=None if whole else max(1, int(width**0.5)), draw=draw,
        )
        feature, cut, left, right = (np.array([node[k] for node in nodes], np.int64) for k in range(4))
        grown.append((feature, _thresholds(edges, feature, cut), left, right, np.array([node[4] for node in nodes]) / trees))
        gains += won / (won.sum() or 1)
    return BoostedTrees(0.0, *padded(grown), gains.tolist(), averaged=True)


def _binned(x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The upper edges of each column's bins, and for each column the bin of every value."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in x.T]
    return edges, np.stack([np.searchsorted(e, c).astype(np.uint8) for e, c in zip(edges, x.T)])


def _thresholds(edges: list[np.ndarray], feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    return np.array([edges[f][c] if c < len(edges[f]) else np.finfo(float).max for f, c in zip(feature, cut)], float)


def padded(trees: list[tuple]) -> list[np.ndarray]:
    most = max(len(t[0]) for t in trees)
    return [np.stack([np.pad(t[k], (0, most - len(t[k]))) for t in trees]) for k in range(5)]


def as_one_forest(forests: list[BoostedTrees]) -> BoostedTrees:
    """The mean over all trees of several forests whose leaf shares are averaged."""
    if len(forests) == 1:
        return forests[0]
    sizes = [len(f.feature) for f in forests]
    shares = [f.value * size / sum(sizes) for f, size in zip(forests, sizes)]
    trees = [tree for f, value in zip(forests, shares) for tree in zip(f.feature, f.threshold, f.left, f.right, value)]
    gains = np.sum([f.gains for f in forests], axis=0)
    return BoostedTrees(0.0, *padded(trees), gains.tolist(), averaged=True)


def fit_boosted(train: DataFrame, params: dict, rows: int = ROWS) -> BoostedTrees:
    """Boost on (features, label) rows, in one task on at most about ``rows`` of them."""
    return BoostedTrees.from_json(fit_in_one_task(train, lambda x, y: boost(x, y, **params).to_json(), rows))
