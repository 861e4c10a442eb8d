"""Find stretches of text that repeat themselves: a menu pasted ten times, a sentence a model could not leave.

A *run* is a maximal stretch of words with a period: every word equals the one
``period`` places later, and no neighbouring word continues that.  Runs come from
the suffix array of a document's words.  Suffixes that share their first d words,
and no more, stand in one interval of the array.  Two of them that lie d words
apart are a square (a passage and its copy, side by side) that cannot be shifted
to the right.  So for every interval, the members of all but its largest part look
for their partner d words before and after, by its place in the suffix array.
Shifting a square to the left as far as its words agree gives the run.

Documents are independent, so Spark deals them to tasks, and a task sorts the
suffixes of many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARACTERS_AT_ONCE = 1 << 21


def suffix_order(s: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``s``, and classes[k]: equal numbers where the next 2**k symbols are equal.

    Doubles the compared length each time and sorts only suffixes that still tie.  The last symbol must be unique."""
    order = np.argsort(s, kind="stable")
    fresh = np.r_[True, s[order[1:]] != s[order[:-1]]]
    rank = np.empty(len(s), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(s)), 0))
    classes, step = [rank], 1
    tied = np.flatnonzero(~(fresh & np.r_[fresh[1:], True]))  # places in the array whose suffix isn't alone in its class
    while len(tied):
        rank = rank.copy()
        members = order[tied]
        first, then = classes[-1][members], classes[-1][members + step]
        by = np.lexsort((then, first))
        members, first, then = members[by], first[by], then[by]
        order[tied] = members
        fresh = np.r_[True, (first[1:] != first[:-1]) | (then[1:] != then[:-1])]
        rank[members] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied = tied[~(fresh & np.r_[fresh[1:], True])]
        classes.append(rank)
        step *= 2
    return order, classes


def shared_words(order: np.ndarray, classes: list[np.ndarray]) -> np.ndarray:
    """For each place in the suffix array, how many symbols its suffix shares with the one before."""
    shared = np.zeros(len(order), np.int64)
    levels = [np.arange(1, len(order))]
    for same in classes:
        at = levels[-1]
        levels.append(at[same[order[at]] == same[order[at - 1]]])
    for k in range(len(classes) - 1, -1, -1):
        at = levels[k + 1]
        a, b = order[at] + shared[at], order[at - 1] + shared[at]
        shared[at] += (classes[k][a] == classes[k][b]).astype(np.int64) << k
    return shared


def intervals(shared: np.ndarray, places: np.ndarray) -> np.ndarray:
    """(first, last, depth, split) for every ``split`` among ``places``: the widest stretch around it whose neighbours
    all share at least depth = shared[split] symbols.  ``places`` are whole stretches between zeros of ``shared``."""
    found, last = [], 0
    open_: list[tuple[int, int, list[int]]] = []  # (depth, first, splits) of intervals without an end yet, deepest last
    for at, depth in zip(places.tolist(), shared[places].tolist()):
        first = last
        while open_ and open_[-1][0] > depth:
            deep, first, splits = open_.pop()
            found += [(first, last, deep, k) for k in splits]
        if open_ and open_[-1][0] == depth:
            open_[-1][2].append(at)
        elif depth:
            open_.append((depth, first, [at]))
        last = at
    found += [(first, last, depth, k) for depth, first, splits in open_ for k in splits]
    return np.array(found, np.int64).reshape(-1, 4)


def squares(order: np.ndarray, shared: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of squares that cannot be shifted to the right, of suffixes whose first symbol begins some passage
    of ``least`` symbols that occurs twice."""
    heads = np.flatnonzero(shared == 0)
    within = np.repeat(np.maximum.reduceat(shared, heads) >= least, np.diff(np.r_[heads, len(shared)]))
    found = intervals(shared, np.flatnonzero(within))
    if not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last, depth, split = found[np.lexsort((found[:, 3], found[:, 0], found[:, 2]))].T
    opens = np.r_[True, (first[1:] != first[:-1]) | (depth[1:] != depth[:-1])]
    # Parts of an interval: from its begin to the first split, between splits, and from the last split to its end.
    begin = np.r_[first[opens], split]
    owner = np.r_[np.cumsum(opens)[opens], np.cumsum(opens)] - 1
    by = np.lexsort((begin, owner))
    begin, owner = begin[by], owner[by]
    low, high, deep = first[opens][owner], last[opens][owner], depth[opens][owner]
    closes = np.r_[owner[1:] != owner[:-1], True]
    end = np.where(closes, high, np.r_[begin[1:], 0] - 1)
    size = end - begin + 1
    starts = np.flatnonzero(np.r_[True, closes[:-1]])
    by_size = np.lexsort((size, owner))
    keep = np.ones(len(size), bool)
    keep[by_size[np.r_[starts[1:], len(size)] - 1]] = False  # the largest part of each interval
    begin, end, low, high, deep, size = (x[keep] for x in (begin, end, low, high, deep, size))
    row = np.repeat(np.arange(len(size)), size)
    member = order[begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    left, period = [], []
    for side in (1, -1):
        other = member + side * deep[row]
        valid = (other >= 0) & (other < len(order))
        at = place[np.where(valid, other, 0)]
        valid &= (at >= low[row]) & (at <= high[row]) & ((at < begin[row]) | (at > end[row]))
        left.append(np.minimum(member, other)[valid])
        period.append(deep[row][valid])
    pairs = np.unique(np.stack((np.concatenate(period), np.concatenate(left)), 1), axis=0)
    return pairs[:, 1], pairs[:, 0]


def runs(s: np.ndarray, shortest: int, times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` symbols and ``times`` periods, by start and period.

    ``times`` must be at least 2.  Symbols that end a document must be unique."""
    if len(s) < max(shortest, times):
        return []
    order, classes = suffix_order(s)
    # In a run of n symbols with period p, any of its words has an occurrence that the run repeats for n - 2p + 1 more.
    least = min(max(shortest - 2 * p + 1, (times - 2) * p + 1) for p in range(1, shortest + 2))
    start, period = squares(order, shared_words(order, classes), least)
    # The square must shift left far enough; both ends of that stretch, as powers of two, are compared at once.
    need = np.maximum(shortest - 2 * period, (times - 2) * period)
    fits = start >= need
    start, period, need = start[fits], period[fits], need[fits]
    power = np.where(need > 0, np.log2(np.maximum(need, 1)).astype(np.int64), 0)
    holds = need <= 0
    for k in range(min(len(classes), int(power.max(initial=0)) + 1)):
        now = np.flatnonzero((power == k) & (need > 0))
        same, a, b = classes[k], start[now] - need[now], start[now] - (1 << k)
        holds[now] = (same[a] == same[a + period[now]]) & (same[b] == same[b + period[now]])
    found: dict[int, list[tuple[int, int]]] = {}
    for i, p in zip(start[holds].tolist(), period[holds].tolist()):
        # Squares come by period; one whose period is a multiple of a known run's with the same end lies in that run.
        known = found.setdefault(i + 2 * p, [])
        if any(p % q == 0 and begin <= i for begin, q in known):
            continue
        begin, width = i, 64
        while begin:
            a = max(begin - width, 0)
            other = np.flatnonzero(s[a:begin] != s[a + p : begin + p])
            if len(other):
                begin = a + int(other[-1]) + 1
                break
            begin, width = a, width * 4
        known.append((begin, p))
    return sorted((begin, end - begin, p) for end, some in found.items() for begin, p in some)


def symbols(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as numbers, equal only for equal words of the same text, with a number of its own after each text;
    and where each text begins."""
    parts, used = [], 0
    for words in texts:
        known = {w: k for k, w in enumerate(dict.fromkeys(words), used)}
        used += len(known) + 1
        parts.append(np.array([*map(known.__getitem__, words), used - 1]))
    return np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])


def analyse(texts: list[str | None], shortest: int, times: int) -> Iterator[tuple[list[dict], str]]:
    """For each text its runs, and its words without the repetitions, joined by single spaces."""
    words = [(t or "").encode("utf-8", "replace").split() for t in texts]
    s, begins = symbols(words)
    of_text: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in runs(s, shortest, times):
        k = int(np.searchsorted(begins, start, "right")) - 1
        of_text[k].append((start - int(begins[k]), length, period))
    for own, found in zip(words, of_text):
        if found:
            stays = np.ones(len(own), bool)
            for start, length, period in found:
                stays[start + period : start + length] = False
            own = [own[i] for i in np.flatnonzero(stays)]
        yield [{"start": a, "length": n, "period": p} for a, n, p in found], b" ".join(own).decode("utf-8", "replace")


def find_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """(row, runs, collapsed): every row of ``docs``, whole, the runs in its column ``text`` and the text without them.

    A run has at least ``shortest`` words and ``times`` periods.  ``runs`` holds
    (start, length, period) in words, by start, then period.  ``collapsed`` keeps
    each run's first period only, with one space between words.  Words are
    separated by ASCII white space.  A null or blank text has no runs and
    collapses to an empty one.  Equal rows get equal results."""

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            group = np.cumsum([len(t or "") for t in batch]) // CHARACTERS_AT_ONCE
            done = [x for _, some in batch.groupby(group) for x in analyse(some.tolist(), shortest, times)]
            yield pd.DataFrame(done, columns=["runs", "collapsed"])

    return docs.select(F.struct("*").alias("row"), search("text").alias("found")).select("row", "found.*")


def report(found: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) from the result of
    ``find_runs``.

    The four numbers describe the run that repeats most often for its period (of equal ones that which starts first, then
    that with the shortest period) and are null without runs.  The digests cover all runs and the collapsed text."""
    # Fractions are compared as products of whole numbers, so that none are rounded.
    most = F.aggregate(
        "runs", F.try_element_at("runs", F.lit(1)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    )
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        F.col("row.doc_id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
