"""Connected components of a graph given as links, for graphs of any size.

Links are turned into stars step by step: each node's neighbours are relinked
to the smallest of them, first the larger neighbours, then the smaller ones.
When nothing changes, every node points at the smallest node of its component.
Minimums combine before the shuffle and joins split heavy keys, so a node with
very many links is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.common import keep


def _relink(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links (a > b): neighbours of each node move to the smallest of them and the node itself."""
    around = links.select("a", "b")
    if both_ways:
        around = around.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = around.where("b > a") if both_ways else around
    out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not both_ways:
        out = out.union(least.select("a", F.col("root").alias("b")))
    return out.where("a > b").distinct()


def components(links: DataFrame, name: str = "links") -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns) that isn't the smallest of its component.

    Links with a null end and links from a node to itself are ignored."""
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    now = keep(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), name)
    mark = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first()
        if found == mark or found[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = found
        now = keep(_relink(_relink(now, both_ways=True), both_ways=False), name)
