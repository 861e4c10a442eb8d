"""Near-duplicate embeddings through an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells.  Every
vector lives in the cell of its two nearest codes.  To find near ones, a vector
visits cells in order of their distance (the multi-sequence walk over both
sorted codebooks) until enough near vectors are expected to have been met; the
number of visits is measured beforehand on made neighbours at exactly the
threshold, the hardest ones to find.  Met pairs are verified by their cosine in
double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.blocks import meet
from punctual.llm.common import keep
from punctual.llm.components import components
from punctual.llm.simhash import merge
from punctual.llm.vectors import matrix, of_one_length, sample

SAMPLE = 10_000
CODES = 64
RECALL = 0.97


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest component so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances, without the points' own lengths, which don't change the order of codes."""
    return (codes**2).sum(axis=1) - 2 * points @ codes.T


def codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """k-means from evenly drawn, distinct starts; a code without points stays where it is."""
    distinct = np.unique(points, axis=0)
    book = distinct[np.random.default_rng(0).permutation(len(distinct))[:codes]]
    for _ in range(rounds):
        nearest = distances(points, book).argmin(axis=1)
        n = np.bincount(nearest, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        book = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], book)
    return book


@dataclass
class Grid:
    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def both(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return distances(vectors[:, :half], self.first), distances(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.both(vectors)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def walks(self, vectors: np.ndarray, visits: int) -> Iterator[list[int]]:
        """For each vector its ``visits`` nearest cells, nearest first."""
        a, b = self.both(vectors)
        first, second = a.argsort(axis=1), b.argsort(axis=1)
        a, b = np.take_along_axis(a, first, 1).tolist(), np.take_along_axis(b, second, 1).tolist()
        for x, y, i_codes, j_codes in zip(a, b, first.tolist(), second.tolist()):
            cells, front = [], [(x[0] + y[0], 0, 0)]
            while front and len(cells) < visits:
                _, i, j = heapq.heappop(front)
                cells.append(i_codes[i] * len(self.second) + j_codes[j])
                if j + 1 < len(y):
                    heapq.heappush(front, (x[i] + y[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(x):
                    heapq.heappush(front, (x[i + 1] + y[0], i + 1, 0))
            yield cells


def fit(vectors: np.ndarray, threshold: float, codes: int = CODES, recall: float = RECALL) -> Grid:
    """A grid over a sample of unit vectors, with the visits that meet a share ``recall`` of vectors whose cosine
    to the visitor is exactly ``threshold``."""
    half = vectors.shape[1] // 2
    grid = Grid(codebook(vectors[:, :half], codes), codebook(vectors[:, half:], codes))
    probes = vectors[:2000]
    aside = np.random.default_rng(1).normal(size=probes.shape)
    aside = aside - (aside * probes).sum(axis=1, keepdims=True) * probes
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    a, b = grid.both(probes)
    total = (a[:, :, None] + b[:, None, :]).reshape(len(probes), -1)
    home = grid.cells(threshold * probes + np.sqrt(1 - threshold**2) * aside)
    nearer = (total < total[np.arange(len(probes)), home][:, None]).sum(axis=1)
    grid.visits = int(np.quantile(nearer, recall, method="higher")) + 1
    return grid


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``embeddings`` (vec_id, embedding).

    Vectors that are null, zero, of an odd length or hold null or non-finite
    components link with nothing and stand alone.  Equal vectors are compared
    once and count as linked with each other.  A null vec_id never names a
    component."""
    rows = embeddings.select("vec_id", "embedding", F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding", F.lit(2)).alias("k2"))
    distinct = keep(
        of_one_length(rows, "embedding")
        .groupBy("k1", "k2")
        .agg(F.first("embedding").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    drawn = sample(distinct, "vector", SAMPLE)
    spark = embeddings.sparkSession
    if not len(drawn) or drawn.shape[1] < 2:
        drawn = np.eye(2)
    grid = spark.sparkContext.broadcast(fit(unit(drawn), threshold))

    @F.pandas_udf("array<int>")
    def visited(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(grid.value.walks(unit(matrix(vectors)), grid.value.visits)))

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(grid.value.cells(unit(matrix(vectors))))

    def compare(residents: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        """Each vector's number of links here, and one link to the group of near ones that it belongs to."""
        if residents.empty or visitors.empty:
            return pd.DataFrame({"node": [], "links": [], "root": []})
        own, guests = residents["node"].to_numpy(), visitors["node"].to_numpy()
        near = (unit(matrix(residents["vector"])) @ unit(matrix(visitors["vector"])).T >= threshold) & (own[:, None] > guests)
        nodes, place = np.unique(np.concatenate((own, guests)), return_inverse=True)
        a, b = np.nonzero(near)
        roots = merge(np.arange(len(nodes)), place[: len(own)][a], place[len(own) :][b])
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, place[: len(own)], near @ visitors["copies"].to_numpy())
        np.add.at(links, place[len(own) :], near.T @ residents["copies"].to_numpy())
        some = links > 0
        return pd.DataFrame({"node": nodes[some], "links": links[some], "root": nodes[roots][some]})

    members = distinct.select("node", "copies", "vector")
    found = keep(
        meet(
            members.withColumn("cell", home("vector")),
            members.withColumn("cell", F.explode(visited("vector"))),
            compare,
            "node long, links long, root long",
        ),
        "vector-links",
    )
    roots = components(found.select("node", "root"), "vector-components")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = distinct.select("k1", "k2", "node", "copies", "least").join(roots, "node", "left").join(counts, "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = placed.join(names, "root").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.select("vec_id", "k1", "k2").join(classes, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
