"""Neighbour search against brute force, and SMOTE's laws."""

from __future__ import annotations

import numpy as np
import pytest

from punctual.operators.neighbors import knn_classify, knn_search


def _points(n, d, seed, dup_every=0):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, d)) * 3, 1)
    if dup_every:
        x[::dup_every] = x[1]  # exact duplicates create distance ties
    return x


def _brute(q, r, rid, k, exclude=None):
    out = []
    for i, row in enumerate(q):
        d2 = ((r - row) ** 2).sum(axis=1)
        idx = np.arange(len(r))
        if exclude is not None:
            keep = rid != exclude[i]
            idx, d2 = idx[keep], d2[keep]
        order = np.lexsort((rid[idx], d2))[:k]
        out.append(list(rid[idx][order]))
    return out


def test_exact_search_equals_brute_force_with_ties(spark):
    r = _points(700, 5, 1, dup_every=7)
    q = _points(120, 5, 2)
    q[:5] = r[1]  # queries sitting exactly on duplicated rows
    rid = np.arange(1000, 1700)
    refs = spark.createDataFrame([(int(i), [float(v) for v in x], int(i % 2)) for i, x in zip(rid, r)], "rid long, features array<double>, rlabel int")
    qs = spark.createDataFrame([(int(i), [float(v) for v in x]) for i, x in enumerate(q)], "qid long, features array<double>")
    got = {}
    for row in knn_search(qs, refs, 9, exact=True, cells=12, block_rows=64).collect():
        got.setdefault(row["qid"], []).append((row["rank"], row["rid"]))
    want = _brute(q, r, rid, 9)
    for i in range(len(q)):
        assert [x for _, x in sorted(got[i])] == want[i]


@pytest.mark.parametrize("cells, block_rows", [(1, 16), (3, 40), (2, 5000)])
def test_exact_search_through_leaves_of_large_cells(spark, cells, block_rows):
    r = np.round(_points(900, 3, 8, dup_every=3) * 4)  # whole numbers: equal distances are exactly equal; a third of all rows are equal
    rid = np.arange(900) * 7
    refs = spark.createDataFrame([(int(i), [float(v) for v in x], 1) for i, x in zip(rid, r)], "rid long, features array<double>, rlabel int")
    qs = refs.selectExpr("rid as qid", "features").where("rid % 5 = 0")
    got = {}
    for row in knn_search(qs, refs, 6, exclude_self=True, cells=cells, block_rows=block_rows).collect():
        got.setdefault(row["qid"], []).append((row["rank"], row["rid"]))
    chosen = rid % 5 == 0
    want = _brute(r[chosen], r, rid, 6, exclude=rid[chosen])
    assert [[x for _, x in sorted(got[i])] for i in rid[chosen]] == want


def test_leaves_stay_small_and_a_query_visits_few(spark):
    from punctual.operators.neighbors import CellIndex

    rows = [(i, [float(v) for v in x], 0) for i, x in enumerate(np.random.default_rng(4).normal(size=(4000, 2)))]
    refs = spark.createDataFrame(rows, "rid long, features array<double>, rlabel int")
    index = CellIndex(refs, cells=2, block_rows=50)
    assert index.leaves.agg({"rows": "max"}).first()[0] < 250
    probes = index.probes(refs.selectExpr("rid as qid", "features").where("rid < 100"), 9)
    assert probes.join(index.leaves, ["cell", "leaf"]).groupBy("qid").agg({"rows": "sum"}).agg({"sum(rows)": "avg"}).first()[0] < 100


def test_a_query_is_compared_with_few_cells_however_many_there_are(monkeypatch):
    from punctual.operators.neighbors import CellTree

    x = np.random.default_rng(6).normal(size=(20_000, 2))
    tree = CellTree(x, 10)
    cells = tree.cell(x)
    tree.fill([(c, int((cells == c).sum()), x[cells == c].min(axis=0), x[cells == c].max(axis=0)) for c in np.unique(cells)])
    compared, is_near = [], tree._is_near
    monkeypatch.setattr(tree, "_is_near", lambda *args: compared.append(len(args[2])) or is_near(*args))
    near = tree.within(x[:500], np.full(500, 0.02))
    assert len(np.unique(cells)) > 2000 and sum(compared) / 500 < 100
    for row, found in zip(x[:500], near):
        assert set(cells[((x - row) ** 2).sum(axis=1) <= 0.02**2]) <= set(found)


def test_exclude_self_and_approximate_recall(spark):
    r = _points(500, 4, 3)
    rid = np.arange(500)
    refs = spark.createDataFrame([(int(i), [float(v) for v in x], 0) for i, x in zip(rid, r)], "rid long, features array<double>, rlabel int")
    qs = refs.selectExpr("rid as qid", "features")
    exact = {}
    for row in knn_search(qs, refs, 5, exact=True, exclude_self=True, cells=10).collect():
        exact.setdefault(row["qid"], []).append((row["rank"], row["rid"]))
    want = _brute(r, r, rid, 5, exclude=rid)
    assert all([x for _, x in sorted(exact[i])] == want[i] for i in range(len(r)))
    approx = {}
    for row in knn_search(qs, refs, 5, exact=False, exclude_self=True, cells=10, min_probe_rows=150).collect():
        approx.setdefault(row["qid"], set()).add(row["rid"])
    recall = np.mean([len(approx.get(i, set()) & set(want[i])) / 5 for i in range(len(r))])
    assert recall >= 0.9


def test_distance_weighted_vote_gives_exact_matches_all_weight(spark):
    train = spark.createDataFrame(
        [(1, [0.0, 0.0], 1), (2, [3.0, 0.0], 0), (3, [0.0, 4.0], 0), (4, [10.0, 10.0], 0)], "id long, features array<double>, label int"
    )
    rows = spark.createDataFrame([(9, [0.0, 0.0]), (10, [1.0, 0.0])], "id long, features array<double>")
    got = {r["id"]: r["probability"] for r in knn_classify(train, rows, 3, weights="distance", cells=1).collect()}
    assert got[9] == 1.0
    w1, w2, w3 = 1 / 1.0, 1 / 2.0, 1 / np.hypot(1.0, 4.0)
    assert abs(got[10] - w1 / (w1 + w2 + w3)) < 1e-12
