"""Remove passages that repeat across a corpus, by windows of three units.

A line of up to 16 words is one unit.  A longer line is cut into units of at
most 16 words: at the first sentence end after 8 words, else after 9 words.  So
a passage of over 50 words that begins with its line holds three whole units,
however few lines it stands on; within a line, units fall into step at the first
end of a sentence of 8 words or more.

Every three consecutive units of a document make a window; windows overlap.  A
window that occurs again anywhere later in the corpus (in order of doc_id, then
place in the text) marks its units there, and the marked stretches are merged
and removed.  The first occurrence stays, so all that goes is still found in an
earlier place.

Units are compared without white space at their ends.  Blank lines make no
windows of their own and go only when they lie inside a removed stretch.
Documents with fewer than three units that aren't blank never change.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.common import keep, let, text_key

EDGES = " \t\r"
COMMON = 1000


# Scripts without spaces between words (Thai, Lao, Khmer, Japanese, Chinese): two characters count as a word there.
DENSE = r"฀-໿ក-៿぀-ヿ㐀-鿿\x{20000}-\x{3FFFF}"
# All other characters but white space, as ranges with the usual ones first: far faster than an exclusion.
LETTER = r"\x21-\x{DFF}\x00-\x08\x0E-\x1F\x{F00}-\x{177F}\x{1800}-\x{303F}\x{3100}-\x{33FF}\x{A000}-\x{1FFFF}\x{40000}-\x{10FFFF}"
WORD = rf"\s*+(?:[{LETTER}]{{1,40}}+|[{DENSE}]{{1,2}}+)"
END = r"""(?:(?<=[.!?…]["')\]”’]?)(?=\s)|(?<=[。！？])|(?=\s*+\z))"""
UNIT = rf"\A(?:{WORD}){{0,16}}+\s*+\z|(?:(?:{WORD}){{8,16}}?{END}|(?:{WORD}){{1,9}}+)(?:\s++\z)?+"


def units(text: Column) -> Column:
    """For each line of the text its units, which together are the line."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.regexp_extract_all(line, F.lit(UNIT), F.lit(0)))


def windows(docs: DataFrame) -> DataFrame:
    """(doc_id, key, first, last, h1, h2): each window's first and last unit and its 128-bit hash."""
    parts = F.transform(F.flatten(units(F.col("text"))), lambda x, i: F.struct(F.trim(x, F.lit(EDGES)).alias("part"), i.alias("at")))
    three = lambda full: F.transform(
        F.slice(full, F.lit(1), F.greatest(F.size(full) - 2, F.lit(0))),
        lambda x, i: F.struct(
            x["at"].alias("first"),
            F.get(full, i + 2)["at"].alias("last"),
            F.xxhash64(x["part"], F.get(full, i + 1)["part"], F.get(full, i + 2)["part"]).alias("h1"),
            F.xxhash64(F.get(full, i + 2)["part"], x["part"], F.get(full, i + 1)["part"], F.lit(3)).alias("h2"),
        ),
    )
    found = let(F.filter(parts, lambda x: x["part"] != ""), three)
    return docs.where("text is not null").select("doc_id", text_key(F.col("text")).alias("key"), F.inline(found))


def _repeats(found: DataFrame, earliest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, key, first, last) of those windows of ``found`` that occur earlier."""
    place = F.struct("doc_id", "key", "first", "last")
    first = found.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(place).alias("earliest")).where("n > 1")
    later = found.join(earliest(first.select("h1", "h2", "earliest")), ["h1", "h2"]).where(place > F.col("earliest"))
    return later.select("doc_id", "key", "first", "last")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, key, stretches): for each document the (first, last) units of windows seen earlier in the corpus.

    Windows are dealt to tasks once, by their hash, for both the search of the first occurrence and the comparison with
    it.  Those that make up a noticeable part of the corpus, ``COMMON`` at most, would crowd one task, so they stay where
    they are and get their first occurrences sent."""
    all_windows = keep(windows(docs), "windows")
    top = all_windows.agg(F.expr(f"approx_top_k(h1, {COMMON}, {16 * COMMON})").alias("top"), F.count("*").alias("n")).first()
    common = [item["item"] for item in top["top"] or [] if item["count"] * COMMON > top["n"]]
    is_common = F.col("h1").isin(common)
    dealt = all_windows.where(~is_common & F.col("h2").isNotNull()).repartition("h1", "h2")
    return (
        _repeats(dealt, lambda first: first)
        .union(_repeats(all_windows.where(is_common), F.broadcast))
        .groupBy("doc_id", "key")
        .agg(F.collect_set(F.struct("first", "last")).alias("stretches"))
    )


def without(lines, stretches) -> tuple[str, int]:
    """The text without the units of the merged stretches, and how many lines lost something."""
    gone = set()
    for s in stretches:
        gone.update(range(s["first"], s["last"] + 1))
    text, touched, at = [], 0, 0
    for line in lines:
        kept = [part for i, part in enumerate(line, at) if i not in gone]
        if len(kept) < len(line):
            touched += 1
            if kept and at in gone:
                kept[0] = kept[0].lstrip(EDGES)
        if kept:
            text.append("".join(kept))
        at += len(line)
    return "\n".join(text), touched


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """(row, text, removed): every row of ``docs``, whole, its text without repeated passages, and how many lines
    went (``removed``), wholly or in part.

    Null texts stay null.  Rows that repeat both doc_id and text are one
    document delivered twice and get the same result."""

    @F.pandas_udf("text string, removed long")
    def cut(lines: pd.Series, stretches: pd.Series) -> pd.DataFrame:
        done = [(None, 0) if s is None else without(x, s) for x, s in zip(lines, stretches)]
        return pd.DataFrame(done, columns=["text", "removed"])

    # otherwise a filter on the result would cut all texts a second time, beside the first
    cut = cut.asNondeterministic()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("text_key"))
    found = repeated_stretches(docs)
    same = rows["text_key"].eqNullSafe(found["key"]) & rows["id"].eqNullSafe(found["doc_id"])
    return (
        rows.join(found, same, "left")
        .withColumn("cut", cut(F.when(F.col("stretches").isNotNull(), units(F.col("row.text"))), "stretches"))
        .select("row", F.coalesce("cut.text", "row.text").alias("text"), F.col("cut.removed").alias("removed"))
    )
