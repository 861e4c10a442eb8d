"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts of up to ``order`` bytes, with the
counts of the bytes that followed them in labelled texts.  A byte's code length
comes from the longest context that has seen it; each longer context that
hasn't costs an escape.  After fitting the counts are frozen, so the code
length of a whole text is a sum over its byte strings of ``order + 1`` bytes,
and the language that codes the text shortest is the prediction.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20


def byte_strings(text: str, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct strings of ``order + 1`` bytes as numbers, with their counts; the text begins after a line end.

    A long text comes in several parts, which together hold each position once."""
    data = np.frombuffer(b"\n" * order + text.encode("utf-8", "replace"), np.uint8)
    for k in range(0, len(data) - order, CHUNK):
        part = data[k : k + CHUNK + order]
        keys = np.zeros(len(part) - order, np.uint32)
        for j in range(order + 1):
            keys = (keys << np.uint32(8)) | part[j : len(part) - order + j]
        yield np.unique(keys, return_counts=True)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class ContextTrees:
    """Frozen statistics of all languages, by context length from 0 to ``order``.

    ``symbols[k]`` are the known strings of k + 1 bytes and ``cost[k]`` the bits of their last byte in each
    language (not a number where unseen); ``contexts[k]`` and ``escape[k]`` are the bits of leaving a context."""

    languages: list[str]
    order: int
    symbols: list[np.ndarray]
    cost: list[np.ndarray]
    contexts: list[np.ndarray]
    escape: list[np.ndarray]

    @classmethod
    def from_counts(cls, languages: list[str], order: int, language: np.ndarray, keys: np.ndarray, n: np.ndarray):
        trees = cls(languages, order, [], [], [], [])
        for k in range(order + 1):
            symbols, at = np.unique(keys & np.uint32((1 << 8 * (k + 1)) - 1), return_inverse=True)
            counts = np.zeros((len(symbols), len(languages)))
            np.add.at(counts, (at, language), n)
            contexts, above = np.unique(symbols >> np.uint32(8), return_inverse=True)
            total = np.zeros((len(contexts), len(languages)))
            kinds = np.zeros_like(total)
            np.add.at(total, above, counts)
            np.add.at(kinds, above, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                cost = np.where(counts > 0, np.log2((total + kinds)[above] / counts), np.nan)
                escape = np.where(kinds > 0, np.log2((total + kinds) / kinds), 0.0)
            trees.symbols.append(symbols)
            trees.contexts.append(contexts)
            trees.escape.append(escape)
            trees.cost.append(cost)
        top = trees.symbols[order]
        trees.cost[order] = trees._bits(top, order)
        return trees

    def _bits(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Code length of each string's last byte after the bytes before it, one column for each language."""
        bits = np.zeros((len(keys), len(self.languages)))
        open_ = np.ones(bits.shape, bool)
        for k in range(order, -1, -1):
            own = keys & np.uint32((1 << 8 * (k + 1)) - 1)
            at, known = _find(self.symbols[k], own)
            cost = np.where(known[:, None], self.cost[k][at], np.nan)
            seen = open_ & ~np.isnan(cost)
            bits[seen] += cost[seen]
            open_ &= ~seen
            at, known = _find(self.contexts[k], own >> np.uint32(8))
            bits += np.where(open_ & known[:, None], self.escape[k][at], 0.0)
        return bits + 8.0 * open_

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's frozen statistics need for the whole text."""
        total = np.zeros(len(self.languages))
        for keys, n in byte_strings(text, self.order):
            at, known = _find(self.symbols[self.order], keys)
            total += n[known] @ self.cost[self.order][at[known]]
            if not known.all():
                total += n[~known] @ self._bits(keys[~known], self.order)
        return total

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The language, its probability if all languages are equally likely beforehand, and the bits it needs."""
        if text is None or not any(map(str.isalpha, text)) or not self.languages:
            return "und", 0.0, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), float(bits[best])


def fit(docs: DataFrame, per_language: int = 600, longest: int = 20_000, order: int = 3) -> ContextTrees:
    """Learn from ``text`` and ``lang``; rows where either is null teach nothing.

    About ``per_language`` different texts of each language are drawn by a hash of the text, and of longer ones a part of
    ``longest`` characters from a place that the hash chooses; so the statistics have a bounded size whatever the corpus.
    Ties between languages go to the first in alphabetical order."""
    known = docs.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], order, [], [], [], [])
    share = F.create_map(*[x for name in languages for x in (F.lit(name), F.lit(per_language / max(sizes[name], 1)))])
    draw = F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(1 << 30)) / (1 << 30)
    place = F.pmod(F.xxhash64("text", F.lit("part")), F.greatest(F.length("text") - longest, F.lit(0)) + 1).cast("int") + 1
    part = F.when(F.length("text") > longest, F.substr("text", place, F.lit(longest))).otherwise(F.col("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch["lang"], batch["text"]):
                for keys, n in byte_strings(text, order):
                    yield pd.DataFrame({"lang": name, "key": keys.astype(np.int64), "n": n})

    counts = (
        known.where(draw < F.element_at(share, F.col("lang")))
        .select("lang", part.alias("text"))
        .distinct()
        .mapInPandas(count, "lang string, key long, n long")
        .groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if counts.empty:
        return ContextTrees([], order, [], [], [], [])
    place = counts["lang"].map(languages.index).to_numpy()
    return ContextTrees.from_counts(languages, order, place, counts["key"].to_numpy().astype(np.uint32), counts["n"].to_numpy())


def half(text: str) -> int:
    """In which half of all texts a text lies, 0 or 1; equal texts lie in the same."""
    return zlib.crc32(text.encode("utf-8", "replace")) & 1


@dataclass
class CrossedTrees:
    """Statistics of each half of all labelled texts; a text is judged by those of the other half, so none vouches for itself."""

    halves: list[ContextTrees]

    @property
    def languages(self) -> list[str]:
        return self.halves[0].languages

    def predict(self, text: str | None) -> tuple[str, float, float]:
        return self.halves[0 if text is None else 1 - half(text)].predict(text)


def fit_on_all(docs: DataFrame, order: int = 2) -> CrossedTrees:
    """Learn from every labelled text, whole.

    Strings of three bytes are so few in written text that the counts stay small however large the corpus is.  A
    language that only one half has is known to both."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[tuple[str, int], list[str]] = {}
        sizes: dict[tuple[str, int], int] = {}

        def counted(place: tuple[str, int]) -> Iterator[pd.DataFrame]:
            sizes.pop(place)
            for keys, n in byte_strings(("\n" * order).join(waiting.pop(place)), order):
                yield pd.DataFrame({"lang": place[0], "half": place[1], "key": keys.astype(np.int64), "n": n})

        for batch in batches:
            for name, text in zip(batch["lang"], batch["text"]):
                place = name, half(text)
                waiting.setdefault(place, []).append(text)
                sizes[place] = sizes.get(place, 0) + len(text)
                if sizes[place] >= CHUNK:
                    yield from counted(place)
        for place in list(waiting):
            yield from counted(place)

    known = docs.where("text is not null and lang is not null").select("lang", "text")
    counts = known.mapInPandas(count, "lang string, half int, key long, n long").groupBy("lang", "half", "key").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return CrossedTrees([ContextTrees([], order, [], [], [], [])] * 2)
    alone = counts.groupby("lang")["half"].transform("nunique") == 1
    halves = []
    for number in (0, 1):
        part = counts[(counts["half"] == number) | alone]
        place = part["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
        halves.append(ContextTrees.from_counts(languages, order, place, part["key"].to_numpy().astype(np.uint32), part["n"].to_numpy()))
    return CrossedTrees(halves)


def identify(docs: DataFrame, trees: ContextTrees | CrossedTrees) -> DataFrame:
    """(row, lang_pred, score, bits): every row of ``docs``, whole, with its predicted language.

    ``score`` compares the known languages with each other only; ``bits`` is the
    text's code length in the predicted one, which tells whether it is written
    in that language at all.  A text that is null or has no letter gets ``und``
    and score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double, bits double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang_pred", "score", "bits"])

    return docs.select(F.struct("*").alias("row"), predict("text").alias("found")).select("row", "found.*")


def usual_bits(found: DataFrame) -> dict[str, float]:
    """For each language, the bits per byte that 99 of 100 labelled texts stay under, from rows of ``identify``.

    The statistics should hold none of the texts they are asked about, which would need fewer bits than others."""
    rate = F.col("bits") / F.octet_length("row.text")
    right = found.where("row.text is not null and row.lang = lang_pred")
    return {r["lang_pred"]: r["most"] for r in right.groupBy("lang_pred").agg(F.percentile_approx(rate, 0.99).alias("most")).collect()}


def is_written_in(usual: dict[str, float], slack: float = 2, free: float = 256) -> Column:
    """Whether a row of ``identify`` needs no more bits than texts in its predicted language do.

    A text may need ``slack`` times the usual bits, and ``free`` bits besides, so that a number or a key in a short
    text does no harm.  Where nothing is known of a language's usual bits, its texts pass."""
    most = F.lit(None).cast("double")
    for name, bits in usual.items():
        most = F.when(F.col("lang_pred") == name, bits).otherwise(most)
    return F.coalesce(F.col("bits") <= slack * most * F.octet_length("row.text") + free, F.lit(True))
