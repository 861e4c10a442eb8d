"""Nearest-neighbour search over feature arrays with a tree of cells, on Spark.

Exact search never pairs every query with every reference row.  A binary tree
divides the feature space, each time at the median of the feature that varies
most; it is fitted on a bounded sample, but every row is put into its cell, and
the box around a cell's rows is exact.  Each query first searches the cell in
which it lies, which gives a provisional k-th distance d_k.  A cell can only
hold a row closer than d_k when its box is that near, so the second pass
searches exactly those cells and no others.  The result is the exact k nearest
rows, ties in distance broken by the smaller id.  Approximate search leaves out
the cells whose boxes are farther than half of d_k.

The number of cells grows with the rows, up to ``MAX_CELLS``, and a query finds
its cells by walking down the tree; so both fitting and searching cost little
more than in proportion to the rows.

Cells that equal rows make large are dealt into leaves, and queries that crowd
into one leaf are split likewise, so no hot place lands in one task.  Inside such
a group, distances are computed with numpy on Arrow batches, and only each
query's k best candidates leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# All tasks that plan a search hold the cells' boxes, 300 bytes each for 19 features.
MAX_CELLS = 1 << 14
CANDIDATE_SCHEMA = "qid long, rid long, rlabel int, dist double"


def near_pairs(
    x: np.ndarray, y: np.ndarray, k: int, names: tuple[np.ndarray, np.ndarray] | None = None, chunk: int = 64
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few rows of ``x`` at a time: the first one's place, and pairs (row, near, squares) of a row, counted from there,
    and a row of ``y``, with their squared distance.  They hold the k nearest of each row, ties included, and few others.

    A matrix product gives all distances but for rounding errors; only what these leave open is measured.  Rows with
    equal ``names`` don't pair."""
    n, last = len(y), min(k, len(y)) - 1
    middle = y.mean(axis=0)
    moved = y - middle
    norms = (moved**2).sum(axis=1)
    # the least distances of ``wide`` groups of ``deep`` rows limit the k-th distance from above
    deep = max(1, min(math.isqrt(n) // 2, n // (last + 1)))
    wide = -(-n // deep)
    table = np.zeros((y.shape[1] + 1, deep * wide))
    table[:-1, :n], table[-1, :n], table[-1, n:] = -2 * moved.T, norms, np.inf
    for start in range(0, len(x), chunk):
        part = x[start : start + chunk]
        away = part - middle
        rough = np.hstack([away, np.ones((len(part), 1))]) @ table
        if names:
            rough[:, :n][names[0][start : start + chunk, None] == names[1]] = np.inf
        least = rough.reshape(len(part), deep, wide).min(axis=1)
        within = np.partition(least, last, axis=1)[:, last] + 1e-13 * (norms.max() + (away**2).sum(axis=1))
        row, near = np.nonzero((rough <= within[:, None]) & (rough < np.inf))
        yield start, row, near, ((part[row] - y[near]) ** 2).sum(axis=1)


def _block_top_k(k: int, exclude_self: bool):
    """The per-group kernel: exact top-k of each query among one block of references."""

    def kernel(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame({"qid": [], "rid": [], "rlabel": [], "dist": []})
        rid, qid, label = refs["rid"].to_numpy(np.int64), queries["qid"].to_numpy(np.int64), refs["rlabel"].to_numpy()
        x, y = np.stack(queries["features"].to_numpy()), np.stack(refs["features"].to_numpy())
        within, out = queries["within"].to_numpy(np.float64), []
        for start, query, ref, squares in near_pairs(x, y, k, (qid, rid) if exclude_self else None):
            near = np.sqrt(squares) <= within[start + query]
            query, ref, squares = query[near], ref[near], squares[near]
            order = np.lexsort((rid[ref], squares, query))
            query, ref, squares = query[order], ref[order], squares[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, ref = query[best], ref[best]
            out.append(pd.DataFrame({"qid": qid[start + query], "rid": rid[ref], "rlabel": label[ref], "dist": np.sqrt(squares[best])}))
        return pd.concat(out)

    return kernel


class CellTree:
    """Places in feature space: a row goes left where its ``axis`` doesn't exceed the ``cut``; cells point at themselves.

    Parents come before their children.  ``low`` and ``high`` are the corners of the box around a node's rows."""

    def __init__(self, sample: np.ndarray, most: int):
        """Divide until no cell holds more than ``most`` rows of ``sample`` that differ."""
        nodes: list[list] = []

        def grow(part: np.ndarray) -> int:
            node = len(nodes)
            nodes.append([0, np.inf, node, node])
            if len(part) > most:
                axis = int(part.std(axis=0).argmax())
                values = part[:, axis]
                cut = np.partition(values, (len(values) - 1) // 2)[(len(values) - 1) // 2]
                if cut == values.max():
                    cut = values[values < cut].max(initial=-np.inf)
                if cut > -np.inf:
                    nodes[node] = [axis, cut, grow(part[values <= cut]), grow(part[values > cut])]
            return node

        grow(sample)
        self.axis, self.left, self.right = (np.array([n[i] for n in nodes], np.int64) for i in (0, 2, 3))
        self.cut = np.array([n[1] for n in nodes], np.float64)
        self.width = sample.shape[1]

    def cell(self, x: np.ndarray) -> np.ndarray:
        """The cell in which each row lies."""
        at, row = np.zeros(len(x), np.int64), np.arange(len(x))
        while True:
            below = np.where(x[row, self.axis[at]] <= self.cut[at], self.left[at], self.right[at])
            if (below == at).all():
                return at
            at = below

    def fill(self, cells: list[tuple[int, int, list[float], list[float]]]) -> None:
        """Set the number and the box of the rows in each cell, and from them those of all nodes."""
        count = len(self.axis)
        self.rows = np.zeros(count, np.int64)
        self.low, self.high = np.full((count, self.width), np.inf), np.full((count, self.width), -np.inf)
        for cell, rows, low, high in cells:
            self.rows[cell], self.low[cell], self.high[cell] = rows, low, high
        for node in range(count - 1, -1, -1):
            if self.left[node] != node:
                both = [self.left[node], self.right[node]]
                self.rows[node], self.low[node], self.high[node] = self.rows[both].sum(), self.low[both].min(axis=0), self.high[both].max(axis=0)

    def homes(self, rows: int) -> np.ndarray:
        """For each node the smallest part of the tree around it that holds ``rows`` rows, or the whole tree."""
        home = np.zeros(len(self.axis), np.int64)
        for node in range(len(home)):
            for child in {self.left[node], self.right[node]} - {node}:
                home[child] = child if self.rows[child] >= rows else home[node]
        return home

    def around(self, x: np.ndarray, home: np.ndarray) -> list[np.ndarray]:
        """The cells of each row's part of the tree, as ``homes`` gives it."""
        found, place = np.unique(home[self.cell(x)], return_inverse=True)
        cells = [self._cells_below(node) for node in found]
        return [cells[i] for i in place]

    def _cells_below(self, node: int) -> np.ndarray:
        at = np.array([node])
        while (self.left[at] != at).any():
            at = np.unique(np.concatenate([self.left[at], self.right[at]]))
        return at[self.rows[at] > 0]

    def within(self, x: np.ndarray, distance: np.ndarray, chunk: int = 256) -> list[np.ndarray]:
        """For each row of ``x`` the cells whose boxes are no farther from it than ``distance``."""
        found = []
        for start in range(0, len(x), chunk):
            part, limit = x[start : start + chunk], distance[start : start + chunk]
            row, at = np.arange(len(part)), np.zeros(len(part), np.int64)
            cells = []
            while len(row):
                near = np.concatenate([self._is_near(part, limit, row[i : i + 65536], at[i : i + 65536]) for i in range(0, len(row), 65536)])
                row, at = row[near], at[near]
                done = self.left[at] == at
                cells.append((row[done], at[done]))
                row, at = np.tile(row[~done], 2), np.concatenate([self.left[at[~done]], self.right[at[~done]]])
            row, at = (np.concatenate(c) for c in zip(*cells))
            order = np.argsort(row, kind="stable")
            found += np.split(at[order], np.searchsorted(row[order], np.arange(1, len(part))))
        return found

    def _is_near(self, x: np.ndarray, limit: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        asked = x[row]
        away = np.maximum(np.maximum(self.low[at] - asked, asked - self.high[at]), 0)
        return (self.rows[at] > 0) & (np.sqrt((away**2).sum(axis=1)) <= limit[row])


class CellIndex:
    """Reference rows in the cells of a tree, and cells of many equal rows in leaves.

    The tree is bounded by ``max_cells`` and is shipped with the functions that
    place rows and plan searches; the rows stay distributed."""

    def __init__(self, refs: DataFrame, cells: int | None = None, block_rows: int = 1024, seed: int = 42, max_cells: int = MAX_CELLS):
        refs_in = refs.select(F.col("rid").cast("long"), "features", F.col("rlabel").cast("int"))
        n = refs_in.count()
        cells = min(max(cells or 1, -(-n // block_rows)), max_cells)
        # eight rows or more for each cell
        share = min(1.0, (8 * cells + 1000) / max(n, 1))
        drawn = F.pmod(F.xxhash64("rid", "features", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30)
        sample = refs_in.where(drawn).select("features").toPandas()["features"].to_list()
        tree = CellTree(np.array(sample, np.float64).reshape(len(sample), -1 if sample else 0), max(1, -(-len(sample) // cells)))

        @F.pandas_udf("int")
        def cell(features: pd.Series) -> pd.Series:
            return pd.Series(tree.cell(np.stack(features.to_numpy())) if len(features) else [], dtype="int32")

        placed = refs_in.withColumn("cell", cell("features") if sample else F.lit(0))
        corners = [F.array(*[of(F.col("features")[i]) for i in range(tree.width)]) for of in (F.min, F.max)]
        # one row for each cell
        held = placed.groupBy("cell").agg(F.count("*"), *corners).collect() if sample else []
        tree.fill([tuple(r) for r in held])
        self.tree = tree
        subs = [(r[0], r[1], -(-r[1] // (2 * block_rows))) for r in held]
        sized = refs.sparkSession.createDataFrame(subs, "cell int, size long, subs int")
        leaves = F.explode(F.sequence(F.lit(0), F.col("subs") - 1)).alias("leaf")
        self.leaves = sized.select("cell", leaves, F.ceil(F.col("size") / F.col("subs")).alias("rows"))
        leaf = F.pmod(F.xxhash64("rid"), F.col("subs")).cast("int").alias("leaf")
        self.refs = placed.join(F.broadcast(sized), "cell").select("cell", leaf, "rid", "features", "rlabel")

    def probes(self, queries: DataFrame, first_rows: int, within: str | None = None, reach: float = 1.0) -> DataFrame:
        """(qid, features, within, cell, leaf): where each query searches first, which is the part of the tree around it
        that holds ``first_rows`` rows.

        With ``within``, a column of distances, these are instead all places that could hold a row so near.  A ``reach``
        below 1 limits them to those within that share of the distance, and the ones searched first."""
        tree = self.tree

        def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            home = tree.homes(first_rows)
            for batch in batches:
                if batch.empty or not tree.rows[0]:
                    continue
                x = np.stack(batch["features"].to_numpy())
                cells = tree.around(x, home) if not within or reach < 1 else None
                if within:
                    near = tree.within(x, reach * batch["within"].to_numpy())
                    cells = [np.union1d(a, b) for a, b in zip(near, cells)] if cells else near
                yield batch.assign(cell=cells)

        asked = queries.select(F.col("qid").cast("long"), "features", (F.col(within) if within else F.lit(float("inf"))).alias("within"))
        planned = asked.mapInPandas(plan, "qid long, features array<double>, within double, cell array<int>")
        if within:
            # the distances come from a search, which would run again for each use
            planned = planned.persist(StorageLevel.MEMORY_AND_DISK)
        return planned.withColumn("cell", F.explode("cell")).join(F.broadcast(self.leaves.select("cell", "leaf")), "cell")

    def search(self, probes: DataFrame, k: int, exclude_self: bool, query_block: int = 4096) -> DataFrame:
        """Top-k candidates of each query among the places (cell, leaf) that ``probes`` names for it."""
        place = ["cell", "leaf"]
        # one row for each leaf
        crowd = F.broadcast(probes.groupBy(*place).agg(F.ceil(F.count("*") / query_block).cast("int").alias("qsubs")))
        qs = probes.join(crowd, place).select(*place, F.pmod(F.xxhash64("qid"), F.col("qsubs")).cast("int").alias("qsub"), "qid", "features", "within")
        # references: one copy per query block of their leaf
        rs = self.refs.join(crowd, place).select(
            *place, F.explode(F.sequence(F.lit(0), F.col("qsubs") - 1)).alias("qsub"), "rid", "features", "rlabel"
        )
        keys = [*place, "qsub"]
        return qs.groupBy(*keys).cogroup(rs.groupBy(*keys)).applyInPandas(_block_top_k(k, exclude_self), CANDIDATE_SCHEMA)


def _best_k(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy("dist", "rid")
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def knn_search(
    queries: DataFrame,
    refs: DataFrame | CellIndex,
    k: int,
    exact: bool = True,
    exclude_self: bool = False,
    cells: int | None = None,
    min_probe_rows: int | None = None,
    block_rows: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """qid, rid, rlabel, dist, rank (1..k): the k nearest reference rows per query.

    ``queries`` has (qid, features); ``refs`` has (rid, features, rlabel), or is
    an index of such rows, for several searches.
    With ``exact`` the result equals a brute-force search (ties by smaller rid);
    otherwise a row may be missing if it is farther than half the k-th distance
    among the ``min_probe_rows`` rows or more that are searched first.
    """
    index = refs if isinstance(refs, CellIndex) else CellIndex(refs, cells=cells, block_rows=block_rows, seed=seed)
    need = k + (1 if exclude_self else 0)
    first_rows = max(need, min_probe_rows or need)
    first = index.search(index.probes(queries, first_rows), k, exclude_self)
    kth = first.groupBy("qid").agg(F.get(F.array_sort(F.collect_list("dist")), F.lit(k - 1)).alias("_dk"))
    # with fewer than k rows found, all cells are open
    bound = F.coalesce(F.col("_dk"), F.lit(float("inf"))) * F.lit(1.0 + 1e-9) + F.lit(1e-9)
    asked = queries.join(kth, on="qid", how="left").withColumn("_within", bound)
    found = index.search(index.probes(asked, first_rows, "_within", 1.0 if exact else 0.5), k, exclude_self)
    return _best_k(found, k).select("qid", "rid", "rlabel", "dist", "rank")


def knn_vote(neighbours: DataFrame, weights: str = "uniform") -> DataFrame:
    """qid, probability (share of label 1), prediction (probability > 0.5).

    With ``weights='distance'`` votes weigh 1/distance, and neighbours at
    distance 0 take all the weight."""
    if weights == "uniform":
        agg = neighbours.groupBy("qid").agg(F.avg(F.col("rlabel").cast("double")).alias("probability"))
    else:
        exact_hits = F.count_if(F.col("dist") == 0)
        agg = neighbours.groupBy("qid").agg(
            exact_hits.alias("_zeros"),
            F.avg(F.when(F.col("dist") == 0, F.col("rlabel").cast("double"))).alias("_zero_share"),
            F.sum(F.when(F.col("dist") > 0, F.col("rlabel") / F.col("dist"))).alias("_w1"),
            F.sum(F.when(F.col("dist") > 0, F.lit(1.0) / F.col("dist"))).alias("_w"),
        ).select("qid", F.when(F.col("_zeros") > 0, F.col("_zero_share")).otherwise(F.col("_w1") / F.col("_w")).alias("probability"))
    return agg.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def labelled_references(train: DataFrame) -> DataFrame:
    """Rows to search, from ``train`` (id, features, label)."""
    return train.select(F.col("id").alias("rid"), "features", F.col("label").alias("rlabel"))


def knn_classify(train: DataFrame | CellIndex, rows: DataFrame, k: int, weights: str = "uniform", exact: bool = True, **kw) -> DataFrame:
    """id, probability, prediction for ``rows`` (id, features) from ``train`` (id, features, label), or from an index of it."""
    refs = train if isinstance(train, CellIndex) else labelled_references(train)
    queries = rows.select(F.col("id").alias("qid"), "features")
    nb = knn_search(queries, refs, k, exact=exact, **kw)
    return knn_vote(nb, weights).withColumnRenamed("qid", "id")
