"""Repeated stretches of words against a plain search."""

from __future__ import annotations

import random

import pytest

from punctual.llm import runs


def plain_runs(words: list[str], shortest: int, times: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(shortest, times * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def repetitive(draw: random.Random) -> str:
    words = [draw.choice("abcdefghijklmnop"[: draw.choice([1, 2, 3, 16])]) for _ in range(draw.randrange(90))]
    if words:
        start, period = draw.randrange(len(words)), draw.randrange(1, 12)
        for i in range(start + period, draw.randrange(start, len(words)) + 1):
            words[i] = words[i - period]
    return draw.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("shortest, times", [(24, 3), (2, 2), (6, 3), (10, 4)])
def test_runs_equal_a_plain_search(shortest, times):
    draw = random.Random(shortest)
    texts = [repetitive(draw) for _ in range(300)]
    for text, (found, collapsed) in zip(texts, runs.analyse(texts, shortest, times)):
        want = plain_runs(text.split(), shortest, times)
        assert [(r["start"], r["length"], r["period"]) for r in found] == want
        gone = {i for a, n, p in want for i in range(a + p, a + n)}
        assert collapsed == " ".join(w for i, w in enumerate(text.split()) if i not in gone)


def test_odd_documents(spark):
    long = "start " + "one two three " * 20_000 + "end"
    texts = [None, "", "   ", "na " * 30, "na " * 30, long, "a b c " * 7]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    got = {r["doc_id"]: r for r in runs.find_runs(docs).select("row.doc_id", "runs", "collapsed").collect()}
    assert [len(got[i]["runs"]) for i in range(7)] == [0, 0, 0, 1, 1, 1, 0]
    assert got[5]["collapsed"] == "start one two three end" and tuple(got[5]["runs"][0]) == (1, 60_000, 3)
    assert (got[0]["collapsed"], got[1]["collapsed"], got[2]["collapsed"], got[3]["collapsed"]) == ("", "", "   ", "na")
    assert runs.report(runs.find_runs(docs.limit(0))).count() == 0


def test_the_report_names_the_run_that_repeats_most(spark):
    # 8.5 periods of 3 words, then 25 periods of one; of equal exponents the first counts.
    texts = ["a b c " * 8 + "a " + "x " + "y " * 25, "y " * 25 + "x " + "z " * 25, "no runs"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in runs.report(runs.find_runs(docs)).collect()}
    assert got == {0: (2, 26, 25, 1, 25_000), 1: (2, 0, 25, 1, 25_000), 2: (0, None, None, None, None)}
