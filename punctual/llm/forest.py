"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are grown on a bounded sample: each node splits its vectors halfway
between two of them.  Every row then goes to one leaf of each tree.  A query
walks all trees at once through one priority queue, always following the branch
whose nearest boundary crossed so far is closest, until it has seen as many
leaves as the forest needs for its target recall.  The rows of those leaves are
reranked by exact inner products.

A larger inner product isn't always a smaller distance.  One more component
brings all rows to the same length, and then it is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.blocks import meet
from punctual.llm.common import keep
from punctual.llm.vectors import matrix, of_one_length, sample

TREES = 4
LEAVES = 64
SAMPLE = 16_000
PROBES = 200
RECALL = 0.95


@dataclass
class Tree:
    """Inner nodes hold a direction, an offset and two children; a negative child is leaf ``-child - 1``."""

    directions: list[np.ndarray] = field(default_factory=list)
    offsets: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def grow(self, vectors: np.ndarray, depth: int, draw: np.random.Generator) -> int:
        """Split ``vectors`` to ``depth`` more levels; returns the new node."""
        if not depth or len(vectors) < 2 or (vectors == vectors[0]).all():
            self.leaves += 1
            return -self.leaves
        a, b = vectors[draw.choice(len(vectors), 2, replace=False)]
        direction = a - b if (a != b).any() else draw.normal(size=vectors.shape[1])
        heights = vectors @ direction
        offset = float(np.median(heights))
        right = heights > offset
        node = len(self.children)
        self.directions.append(direction / max(np.linalg.norm(direction), 1e-300))
        self.offsets.append(offset / max(np.linalg.norm(direction), 1e-300))
        self.children.append([0, 0])
        for side, part in enumerate((vectors[~right], vectors[right])):
            self.children[node][side] = self.grow(part, depth - 1 if len(part) else 0, draw)
        return node

    def heights(self, vectors: np.ndarray) -> np.ndarray:
        """Signed distance of each vector from each node's boundary."""
        return vectors @ np.array(self.directions).T - np.array(self.offsets) if self.children else np.zeros((len(vectors), 1))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        heights, at = self.heights(vectors), np.full(len(vectors), 0 if self.children else -1)
        children = np.array(self.children or [[0, 0]])
        while (inner := at >= 0).any():
            at[inner] = children[at[inner], (heights[inner, at[inner]] > 0).astype(int)]
        return -at - 1


@dataclass
class Forest:
    """``length`` is the length to which rows are brought; ``visits`` the leaves that a query sees."""

    trees: list[Tree]
    length: float
    scale: float
    visits: int = 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.scale
        rest = np.sqrt(np.maximum(self.length**2 - (scaled**2).sum(axis=1), 0))
        return np.column_stack((scaled, rest))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """One leaf in each tree, numbered through all trees."""
        lifted = self.lifted(vectors)
        starts = np.cumsum([0, *[t.leaves for t in self.trees]])
        return np.column_stack([t.leaf_of(lifted) + s for t, s in zip(self.trees, starts)])

    def walks(self, queries: np.ndarray, visits: int) -> Iterator[list[int]]:
        """For each query, leaves of all trees in the order of the shared queue."""
        size = np.linalg.norm(queries / self.scale, axis=1, keepdims=True)
        flat = np.column_stack((queries / self.scale / np.maximum(size, 1e-300) * self.length, np.zeros(len(queries))))
        starts = np.cumsum([0, *[t.leaves for t in self.trees]]).tolist()
        heights = [t.heights(flat) for t in self.trees]
        for q in range(len(queries)):
            own = [h[q].tolist() for h in heights]
            queue = [(-np.inf, k, 0 if t.children else -1) for k, t in enumerate(self.trees)]
            seen: list[int] = []
            while queue and len(seen) < visits:
                crossed, k, node = heapq.heappop(queue)
                while node >= 0:
                    height, (low, high) = own[k][node], self.trees[k].children[node]
                    near, far = (high, low) if height > 0 else (low, high)
                    heapq.heappush(queue, (max(crossed, abs(height)), k, far))
                    node = near
                seen.append(starts[k] - node - 1)
            yield seen


def best(scores: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest scores of each row of ``scores``, ties to smaller ids; a query's own id doesn't count."""
    order = np.argsort(ids, kind="stable")
    ids, scores = ids[order], np.where(ids[order] == queries[:, None], -np.inf, scores[:, order])
    if scores.shape[1] > k:
        bar = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        above = np.where(scores > bar, 2, np.where(scores == bar, 1, 0))
        ties = (above == 1) & (np.cumsum(above == 1, axis=1) <= k - (above == 2).sum(axis=1, keepdims=True))
        row, place = np.nonzero((above == 2) | ties)
    else:
        row, place = np.nonzero(np.ones(scores.shape, bool))
    found = pd.DataFrame({"query_id": queries[row], "vec_id": ids[place], "score": scores[row, place]})
    return found[found["score"] > -np.inf]


def top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query among the candidates of all leaves."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _exact(rows: DataFrame, probes: pd.DataFrame, k: int) -> pd.DataFrame:
    """The true neighbours of a bounded set of probes among all rows."""
    ids, vectors = probes["vec_id"].to_numpy(), matrix(probes["embedding"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = best(vectors @ matrix(batch["embedding"]).T, batch["vec_id"].to_numpy(), ids, k)
                yield found.merge(batch, on="vec_id")

    each = rows.mapInPandas(scan, "query_id long, vec_id long, score double, embedding array<double>")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas()


def fit(rows: DataFrame, k: int, trees: int = TREES, leaves: int = LEAVES, recall: float = RECALL) -> Forest:
    """Grow the forest on about 16,000 rows and measure, on about 200 probes against all rows, how many leaves a query
    must see to find the share ``recall`` of its true neighbours."""
    drawn = sample(rows, "embedding", SAMPLE)
    largest = rows.agg(F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x))))).first()[0] or 1.0
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (x / largest) * (x / largest))
    forest = Forest([], float(np.sqrt(rows.agg(F.max(squares)).first()[0] or 1.0)), float(largest))
    draw = np.random.default_rng(0)
    for _ in range(trees):
        tree = Tree()
        tree.grow(forest.lifted(drawn) if len(drawn) else np.zeros((0, 2)), int(np.log2(leaves)), draw)
        forest.trees.append(tree)
    everything = sum(t.leaves for t in forest.trees)
    probes = rows.orderBy(F.xxhash64("vec_id", F.lit("probe"))).limit(PROBES).toPandas()
    true = _exact(rows, probes, k) if len(probes) else pd.DataFrame()
    if not len(true):
        forest.visits = everything
        return forest
    place = np.zeros((len(probes), everything), np.int64)
    for q, walk in enumerate(forest.walks(matrix(probes["embedding"]), everything)):
        place[q, walk] = np.arange(len(walk))
    row = true["query_id"].map({v: q for q, v in enumerate(probes["vec_id"])}).to_numpy()
    first_met = place[row[:, None], forest.leaves_of(matrix(true["embedding"]))].min(axis=1)
    forest.visits = int(np.quantile(first_met, recall, method="higher")) + 1
    return forest


def neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` rows of ``embeddings`` with the largest
    inner products found, but never the query's own vec_id; all, if there are fewer.

    Both tables have vec_id and embedding.  Vectors that are null, zero, of an
    odd length or hold null or non-finite components take no part, nor do rows
    without a vec_id.  Rows that repeat a vec_id count once, with their best score."""
    doubles = lambda df: df.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = keep(of_one_length(doubles(embeddings), "embedding"), "search-rows")
    size = len((rows.select("embedding").first() or [[]])[0])
    asked = doubles(queries).join(rows.select("vec_id").distinct(), "vec_id", "left_semi").where(F.size("embedding") == size)
    forest = embeddings.sparkSession.sparkContext.broadcast(fit(rows, k))

    @F.pandas_udf("array<int>")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(forest.value.leaves_of(matrix(vectors))))

    @F.pandas_udf("array<int>")
    def walk(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(forest.value.walks(matrix(vectors), forest.value.visits)))

    def rerank(residents: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if residents.empty or visitors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        scores = matrix(visitors["embedding"]) @ matrix(residents["embedding"]).T
        return best(scores, residents["vec_id"].to_numpy(), visitors["vec_id"].to_numpy(), k)

    found = meet(
        rows.withColumn("cell", F.explode(home("embedding"))),
        asked.withColumn("cell", F.explode(walk("embedding"))),
        rerank,
        "query_id long, vec_id long, score double",
    )
    return top(found, k).select("query_id", "rank", "vec_id", "score")
