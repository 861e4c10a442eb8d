"""Rank all documents of a corpus for each of many texts, by the words they share.

A match of a rare word counts more, and counts less the longer the document is
(a form of BM25 in whole numbers).  Only the words of the searched texts matter,
so each document is reduced to the counts of those, ordered from the corpus's most
frequent word to the rarest.  Sorted documents then share the beginnings of their
vectors and form a tree: a path from its root is a run of common words, and every
node knows, for all documents below it, the highest count of each word and the
least length penalty.  These bound the score of any document below.  The search
follows the most promising branch first and leaves out each branch whose bound is
below the k-th best score so far, so its result is exact.

Every task grows trees for its own documents, and the best of each task meet in
one ranking.  Searched texts come in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.common import keep

# A word is a stretch of ASCII letters, digits and characters beyond ASCII; capital ASCII letters count as small ones.
FOLD = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
TREE, LEAF = 8192, 64
BLOCK_BYTES = 1 << 17
NO_ID = -(1 << 63)


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def weigh(tf: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What ``tf`` matches of a word with weight 1 add to the score of a document with that length penalty."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * penalty)


@dataclass
class Query:
    """A searched text: its words as numbers, and their weights times their number of repeats."""

    key: int
    words: np.ndarray
    weights: np.ndarray


class DocumentTree:
    """Documents as sorted vectors (from the most frequent word to the rarest) with shared beginnings.

    ``counts`` holds each vector as pairs (word, number of matches); words are numbered by falling frequency."""

    def __init__(self, ids: np.ndarray, penalties: np.ndarray, counts: list[np.ndarray], vocabulary: int):
        paths = [c[:, 0].astype(">u4").tobytes() for c in counts]  # compare like the lists of words that they hold
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.ids, self.penalties = ids[order], penalties[order]
        self.begin = np.cumsum([0, *(len(counts[i]) for i in order)])
        self.words, self.matches = np.concatenate([counts[i] for i in order]).T
        self.span = [(0, len(ids))]
        self.children: list[list[int]] = []
        shared = [0]  # how many first words all documents of a node have in common
        for node, (low, high) in enumerate(self.span):  # grows meanwhile
            parts, depth = self._branches(low, high, shared[node])
            self.children.append([*range(len(self.span), len(self.span) + len(parts))])
            self.span += parts
            shared += [depth] * len(parts)
        self.least = np.array([self.penalties[low:high].min() for low, high in self.span])
        self.most = np.zeros((len(self.span), vocabulary), np.int32)
        for node in range(len(self.span) - 1, -1, -1):
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(0)
            else:
                some = slice(self.begin[self.span[node][0]], self.begin[self.span[node][1]])
                np.maximum.at(self.most[node], self.words[some], self.matches[some])

    def _branches(self, low: int, high: int, depth: int) -> tuple[list[tuple[int, int]], int]:
        """Where the documents ``low`` to ``high`` part after ``depth`` equal words, and how many words each part shares.

        Neighbouring branches of few documents stay together, as one leaf."""
        if high - low <= LEAF:
            return [], depth
        while True:
            at = self.begin[low:high] + depth
            ended = at >= self.begin[low + 1 : high + 1]
            if ended.all():  # equal vectors
                return [(a, min(a + LEAF, high)) for a in range(low, high, LEAF)], depth
            word = np.where(ended, -1, self.words[np.minimum(at, len(self.words) - 1)])
            cuts = np.flatnonzero(word[1:] != word[:-1]) + low + 1
            depth += 1
            if len(cuts):
                break
        parts: list[tuple[int, int]] = []
        for a, b in zip([low, *cuts.tolist()], [*cuts.tolist(), high]):
            if parts and b - parts[-1][0] <= LEAF:
                parts[-1] = (parts[-1][0], b)
            else:
                parts.append((a, b))
        return parts, depth

    def bounds(self, query: Query) -> np.ndarray:
        """For each node, a score that no document below it exceeds."""
        return weigh(self.most[:, query.words].astype(np.int64), self.least[:, None]) @ query.weights

    def scores(self, leaf: int, weight: np.ndarray) -> np.ndarray:
        low, high = self.span[leaf]
        some = slice(self.begin[low], self.begin[high])
        of = weight[self.words[some]]
        hit = np.flatnonzero(of)
        row = np.searchsorted(self.begin[low + 1 : high + 1], hit + self.begin[low], "right")
        out = np.zeros(high - low, np.int64)
        np.add.at(out, row, of[hit] * weigh(self.matches[some][hit], self.penalties[low + row]))
        return out

    def search(self, query: Query, weight: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (-score, id) among ``best`` and the documents of this tree.  ``weight`` holds the weight of every word."""
        bound, open_ = self.bounds(query).tolist(), [0]
        while open_:
            node = open_.pop()
            if bound[node] <= 0 or len(best) == k and bound[node] < -best[-1][0]:
                continue
            if self.children[node]:
                open_ += sorted(self.children[node], key=bound.__getitem__)
                continue
            found = self.scores(node, weight)
            least = -best[-1][0] if len(best) == k else 1
            low = self.span[node][0]
            better = [(-int(found[i]), int(self.ids[low + i])) for i in np.flatnonzero(found >= least)]
            if better:
                best = sorted(best + better)[:k]
        return best


def blocks(items: DataFrame, size: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Distinct (id, words) of ``items``, in blocks of about ``size`` bytes of text."""
    block, held = [], 0
    for row in items.distinct().toLocalIterator():
        words = terms(row[1])
        if words:
            block.append((row[0], words))
            held += len(row[1])
        if held > size:
            yield block
            block, held = [], 0
    if block:
        yield block


def vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, words, matches): each document's number of words, and which of the ``known`` ones it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            out = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                found = terms(text)
                if found:
                    mine = np.array([i for i in map(number, found) if i is not None], np.int32)
                    words, matches = np.unique(mine, return_counts=True)
                    out.append((key, len(found), words, matches.astype(np.int32)))
            yield pd.DataFrame(out, columns=["doc_id", "n", "words", "matches"])

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInPandas(count, "doc_id long, n long, words array<int>, matches array<int>")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each text of ``items`` the ``k`` documents that match it best.

    ``docs`` needs the columns doc_id and text, ``items`` item_id and text.  Every
    row of ``docs`` with at least one word is a document of its own.  Documents
    with equal scores rank by doc_id; those without any of the item's words don't
    appear.  Equal rows of ``items`` are one item; rows with equal ids and
    different texts are ranked apart.

    With N documents of L words in all, a word in df of them weighs
    floor(1000 ln((2N+2)/(2df+1))); one with tf matches in a document of n words
    adds weight * (10^9 tf div (1000 tf + 8 (25 + 75 n N div L)))."""
    found = []
    for block in blocks(items.select("item_id", "text"), BLOCK_BYTES):
        known = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in block for w in words))}
        held = keep(vectors(docs, known), "word-counts")
        many, length = held.agg(F.count("*"), F.sum("n")).first()
        if many:
            holding = np.zeros(len(known), np.int64)
            for row in held.select(F.explode("words").alias("word")).groupBy("word").count().collect():
                holding[row[0]] = row[1]
            found.append(_search(held, block, holding, known, many, length, k).withColumn("block", F.lit(len(found))))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("block", "key").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _search(
    held: DataFrame, block: list[tuple[int | None, list[bytes]]], holding: np.ndarray, known: dict[bytes, int], many: int, length: int, k: int
) -> DataFrame:
    """(key, item_id, doc_id, score): the ``k`` best documents of each task for each item of the block.

    ``holding`` says how many of all ``many`` documents, with ``length`` words in all, hold each known word."""
    number = np.empty(len(known), np.int64)
    number[np.argsort(-holding, kind="stable")] = np.arange(len(known))
    weight = np.array([floor(1000 * log((2 * many + 2) / (2 * int(df) + 1))) for df in holding])
    queries = []
    for key, (_, words) in enumerate(block):
        repeats = Counter(known[w] for w in words)
        own = np.array([w for w in repeats if holding[w]], np.int64)
        queries.append(Query(key, number[own], weight[own] * np.array([repeats[w] for w in own.tolist()], np.int64)))
    shared = held.sparkSession.sparkContext.broadcast((number, [q for q in queries if len(q.words)]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, queries = shared.value
        best: dict[int, list[tuple[int, int]]] = {q.key: [] for q in queries}
        weights = np.zeros(len(number), np.int64)

        def visit(rows: list[pd.DataFrame]) -> None:
            part = pd.concat(rows)
            vectors = [np.stack((number[w], n), 1) for w, n in zip(part["words"], part["matches"])]
            vectors = [v[np.argsort(v[:, 0])] for v in vectors]
            penalty = 25 + (75 * many * part["n"].to_numpy()) // length
            tree = DocumentTree(part["doc_id"].to_numpy(), penalty, vectors, len(number))
            for q in queries:
                weights[q.words] = q.weights
                best[q.key] = tree.search(q, weights, best[q.key], k)
                weights[q.words] = 0

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= TREE:
                visit(waiting)
                waiting = []
        if waiting:
            visit(waiting)
        rows = [(key, i, -score) for key, found in best.items() for score, i in found]
        yield pd.DataFrame(rows, columns=["key", "doc_id", "score"]).astype("int64")

    names = held.sparkSession.createDataFrame([(key, item) for key, (item, _) in enumerate(block)], "key long, item_id long")
    return held.mapInPandas(search, "key long, doc_id long, score long").join(F.broadcast(names), "key").select("key", "item_id", "doc_id", "score")
