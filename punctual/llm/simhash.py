"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles.  Two fingerprints that differ in at most ``radius`` bits
agree on at least one of ``radius + 1`` fixed parts, so fingerprints are dealt
out by the value of each part; within a deal, tiles are compared exactly with
exclusive-or and bit counts, and tile pairs whose population counts lie
further apart than the radius are skipped.  Equal fingerprints are compared
once.  A deal that is too large for one task is cut into blocks, and every pair
of its blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.common import keep
from punctual.llm.components import components

SEED = 42
TILE = 1024
BLOCK = 16_384


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's shingles of ``shingle`` words, as an unsigned 64-bit number; 0 for a text without words.

    A-Z become lower case; words are runs of anything but ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    wide = min(shingle, len(words))
    spans = zip(starts[: len(words) - wide + 1].tolist(), ends[wide - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(row, fingerprint): every row of ``docs``, whole, with its fingerprint as a signed long."""

    @F.pandas_udf("long")
    def marks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64), dtype="int64")

    return docs.select(F.struct("*").alias("row"), marks("text").alias("fingerprint"))


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i] for all i; roots[x] is the smallest member of x's set."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        parent = np.arange(len(roots))
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parent != parent[parent]).any():
            parent = parent[parent]
        roots = parent[roots]


def near_in_tiles(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join every two fingerprints within ``radius`` bits, one from each side (or both from
    ``left``); a set of mutually near ones gets one link for each member, not one for each pair."""
    both = left if right is None else np.concatenate((left, right))
    order = np.argsort(np.bitwise_count(both), kind="stable")
    values, side = both[order], (order >= len(left))
    counts = np.bitwise_count(values).astype(np.int64)
    roots = np.arange(len(values))
    cuts = range(0, len(values), TILE)
    for i in cuts:
        for j in cuts[i // TILE :]:
            if counts[j] - counts[min(i + TILE, len(values)) - 1] > radius:
                break
            near = np.bitwise_count(values[i : i + TILE, None] ^ values[None, j : j + TILE]) <= radius
            if right is not None:
                near &= side[i : i + TILE, None] != side[None, j : j + TILE]
            a, b = np.nonzero(near)
            roots = merge(roots, a + i, b + j)
    moved = np.flatnonzero(roots != np.arange(len(roots)))
    return values[moved], values[roots[moved]]


def near_links(marks: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of ``marks`` (distinct fingerprints) within ``radius`` bits."""
    cuts = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    values = 1 << max(b - a for a, b in zip(cuts, cuts[1:]))
    slots = min(values, max(8, marks.count() // BLOCK))
    part = lambda k: F.shiftrightunsigned("fingerprint", cuts[k]).bitwiseAND((1 << (cuts[k + 1] - cuts[k])) - 1)
    dealt = marks.select(
        "fingerprint", F.posexplode(F.array(*[part(k) for k in range(radius + 1)])).alias("part", "value")
    )
    # At most (radius + 1) * 2 ** (64 / (radius + 1)) rows, however many documents there are.
    sizes = dealt.groupBy("part", "value").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.coalesce("blocks", F.lit(1))).cast("int")
    blocks = (
        dealt.join(F.broadcast(sizes), ["part", "value"], "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        .select(
            "part", (F.col("value") % slots).alias("slot"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
            "value", "own", "fingerprint",
        )
    )

    def compare(key: tuple[Any, ...], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("value")
        found, i, j = [], key[2], key[3]
        marks, own = rows["fingerprint"].to_numpy().view(np.uint64), rows["own"].to_numpy()
        ends = np.flatnonzero(np.diff(rows["value"].to_numpy(), append=-1)) + 1
        for a, b in zip([0, *ends[:-1]], ends):
            if b - a > 1:
                first = own[a:b] == i
                found.append(near_in_tiles(marks[a:b][first], None if i == j else marks[a:b][~first], radius))
        return pd.DataFrame({c: np.concatenate([x[k] for x in found] or [np.zeros(0, np.uint64)]).view(np.int64) for k, c in enumerate("ab")})

    return blocks.groupBy("part", "slot", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(row, fingerprint, component_id): every row of ``docs``, whole, with the smallest doc_id that links reach.

    Null and empty texts have fingerprint 0 and link like any other.  Rows that
    repeat a doc_id keep it; a null doc_id joins a component but never names it."""
    marked = keep(fingerprints(docs.select("doc_id", "text"), shingle).select("row.doc_id", "fingerprint"), "fingerprints")
    distinct = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), radius), "fingerprint-links")
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(placed.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: that with the smallest doc_id.

    Of rows that repeat this doc_id exactly one stays.  Rows without a doc_id can't be named and all stay."""
    found = near_duplicates(docs, shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))
