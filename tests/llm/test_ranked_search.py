"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

from punctual.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}
DOCS, ITEMS = "doc_id long, text string, score string, n int", "item_id long, text string, words string"


def every_score(docs, items, k=10):
    counted = [(i, Counter(WORD.findall((t or "").translate(SMALL)))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    many, length = len(counted), sum(n for *_, n in counted)
    holding = Counter(w for _, c, _ in counted for w in c)
    out = []
    for item, text in dict.fromkeys(items):
        scored = []
        for i, c, n in counted:
            penalty = 25 + 75 * n * many // length
            score = sum(
                floor(1000 * log((2 * many + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * penalty))
                for w in WORD.findall((text or "").translate(SMALL))
                if c[w]
            )
            scored += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def ranked(spark, docs, items):
    found = ranked_search.rank_documents(
        spark.createDataFrame([(*d, "s", 1) for d in docs], DOCS), spark.createDataFrame([(*i, "w") for i in items], ITEMS)
    )
    return sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())


def made_up(seed: int):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Größe", "NIÑO", "ÉTÉ", "x-y", "a_b"]
    prose = lambda n: " ".join(words[min(int(draw.expovariate(0.03)), len(words) - 1)] for _ in range(n))
    docs = [prose(draw.randrange(1, 80)) for _ in range(700)]
    docs += docs[:40] * 4 + [None, "", "-- !!", prose(30_000), "W1 w1 W1"]
    items = [(i, prose(draw.randrange(1, 40))) for i in range(20)]
    return list(enumerate(docs)), items


def test_ranks_equal_those_of_every_score(spark, monkeypatch):
    docs, items = made_up(3)
    items += [items[0], (50, None), (51, "?"), (52, "nowhere"), (53, "w1 w1 w1 Größe größe")]
    assert ranked(spark, docs, items) == every_score(docs, items)
    # Small trees, leaves and blocks take the same way many times.
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 200)
    assert ranked(spark, docs, items[:6]) == every_score(docs, items[:6])


def test_the_tree_finds_the_best_in_any_shape(monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF", 2)
    import numpy as np

    draw = np.random.default_rng(5)
    counts = [np.stack((np.sort(draw.choice(12, n, replace=False)), draw.integers(1, 5, n)), 1) for n in draw.integers(0, 8, 200)]
    penalties = draw.integers(25, 200, 200)
    tree = ranked_search.DocumentTree(np.arange(200), penalties, counts, 12)
    weight = np.zeros(12, np.int64)
    weight[[1, 4, 9]] = 700, 1500, 20
    query = ranked_search.Query(0, np.array([1, 4, 9]), weight[[1, 4, 9]])
    plain = [(-int(sum(weight[w] * ranked_search.weigh(n, penalties[i]) for w, n in c)), i) for i, c in enumerate(counts)]
    assert tree.search(query, weight, [], 7) == sorted(p for p in plain if p[0])[:7]


def test_empty_tables_and_missing_ids(spark):
    assert ranked(spark, [], [(1, "a")]) == []
    assert ranked(spark, [(1, "a")], []) == []
    assert [r[:3] for r in ranked(spark, [(None, "a b"), (3, "a c")], [(1, "b")])] == [(1, 1, None)]
