"""Pack tokenized documents into training sequences of a fixed length.

Only lengths matter for packing, and there are no more distinct lengths than a
sequence has tokens.  So the whole corpus is packed from one small histogram:
the driver finds *patterns* (which lengths share a sequence, and how many
sequences look alike), and Spark deals the pieces to the places that the
patterns leave for their length.

The patterns come from bin completion, a branch-and-bound search: each step
takes the longest piece that is left and tries the fillings for the rest of its
sequence that no other filling dominates, least waste first.  A branch ends when
its waste rules out fewer sequences than the best packing so far, which at first
is that of best-fit decreasing.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from punctual.llm.common import keep
from punctual.operators.ranking import rank_within

CACHED = 400_000
WORD = 40


class CachedEncoder:
    """A tokenizer that drops white space, with the ids of short words kept.

    Pieces never span white space then, so a text's ids are those of its parts between spaces and line ends.
    The first words that come are kept, which are mostly the frequent ones."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Texts that hold one of these, such as an end-of-text mark, go through the tokenizer as a whole.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}
        # Whether plain words become lower case, and a comma or full stop after them stands apart.
        self.plain = self._pieces("Ab.") == ["ab", "."] and self._pieces("zY,") == ["zy", ","]

    def _pieces(self, part: str) -> list[str]:
        clean = self.tokenizer.normalizer.normalize_str(part)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)]

    def _part(self, part: str) -> bytes:
        body = part[:-1] if part[-1] in ".," else part
        if not (self.plain and body.isascii() and body.isalpha()):
            ids = b"".join(map(self._word, self._pieces(part)))
        elif part.islower() and body is part:
            ids = self._word(part)
        else:
            word = body.lower()
            ids = (self.known[word] if word in self.known else self._part(word)) + (b"" if body is part else self._word(part[-1]))
        if len(part) <= WORD and len(self.known) < CACHED:
            self.known[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if any(mark in text for mark in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known = self.known
        return b"".join([known[p] if p in known else self._part(p) for p in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=1)
def encoder(path: str) -> CachedEncoder:
    """One for each Python worker, which runs many tasks."""
    return CachedEncoder(path)


def tokenize(docs: DataFrame, tokenizer: str, longest: int = 4096, end: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's ids and the id ``end``, in pieces of at most ``longest``.

    ``ids`` are little-endian unsigned 32-bit numbers.  A null text counts as
    empty and gives one piece that holds only ``end``.  ``tokenizer`` is the
    path of a tokenizer file that every executor can read."""
    closing, step = np.array([end], "<u4").tobytes(), 4 * longest
    out = T.ArrayType(T.BinaryType())

    @F.pandas_udf(out)
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            whole = [encoder(tokenizer).encode(t or "") + closing for t in batch]
            yield pd.Series([[ids[k : k + step] for k in range(0, len(ids), step)] for ids in whole])

    cut = docs.select("doc_id", F.posexplode(pieces("text")).alias("piece", "ids"))
    return cut.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * longest).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


Pattern = tuple[int, ...]


def best_fit(counts: dict[int, int], size: int) -> Counter[Pattern]:
    """Best-fit decreasing over a histogram: equal sequences are filled together."""
    room: list[Counter[Pattern]] = [Counter() for _ in range(size + 1)]
    used = bytearray(size + 1)

    def put(pattern: Pattern, free: int, length: int, each: int, many: int) -> None:
        if many:
            room[free - each * length][pattern + (length,) * each] += many
            used[free - each * length] = 1

    for length in sorted(counts, reverse=True):
        left, free = counts[length], used.find(1, length)
        while left:
            fresh = free < 0
            free = size if fresh else free
            pattern, many = ((), left) if fresh else room[free].popitem()
            each = free // length
            full, rest = divmod(min(left, many * each), each)
            put(pattern, free, length, each, full)
            put(pattern, free, length, rest, bool(rest))
            left -= full * each + rest
            if not fresh:
                if many > full + bool(rest):
                    room[free][pattern] = many - full - bool(rest)
                used[free] = bool(room[free])
            free = used.find(1, length)
    found: Counter[Pattern] = Counter()
    for some in room:
        found.update(some)
    return found


def least_sequences(counts: dict[int, int], size: int) -> int:
    """No packing has fewer sequences: for some limit t, pieces over half a sequence need one each, and what the
    pieces from t to a half exceed the space beside those that leave at least t needs more."""
    n = np.zeros(size + 2, np.int64)
    for length, many in counts.items():
        n[length] = many
    many, total = np.cumsum(n), np.cumsum(n * np.arange(size + 2))
    half, t = size // 2, np.arange(1, size // 2 + 1)
    beside = (many[size - t] - many[half]) * size - (total[size - t] - total[half])
    more = -(-np.maximum(total[half] - total[t - 1] - beside, 0) // size)
    return int(many[size] - many[half] + more.max())


def fillings(left: dict[int, int], lengths: list[int], room: int, most: int = 64) -> list[Pattern]:
    """Undominated ways to fill ``room`` with pieces that are left, least waste first: nothing else fits in, and no
    longer piece fits in place of one that is there.  ``lengths`` are those left, ascending."""
    found: list[Pattern] = []

    def grow(below: int, chosen: Pattern, free: int) -> None:
        top = min(bisect_right(lengths, free), below)
        if not top:
            longer = (lengths[bisect_right(lengths, m) : bisect_right(lengths, m + free)] for m in set(chosen))
            if not any(left[n] > chosen.count(n) for some in longer for n in some):
                found.append(chosen)
            return
        for k in range(top - 1, max(top - 9, -1), -1):
            if len(found) < most:
                many = min(left[lengths[k]], free // lengths[k])
                grow(k, chosen + (lengths[k],) * many, free - many * lengths[k])

    grow(len(lengths), (), room)
    return sorted(found, key=sum, reverse=True)


def plan(counts: dict[int, int], size: int, effort: int = 4000) -> Counter[Pattern]:
    """Patterns with their number of sequences, for ``counts`` pieces of each length.

    Where the filling with the least waste isn't the right one, that is as likely early as late.  So the first pass
    follows those fillings only, the next may turn from them once, the next twice, and each turns as early as it can.
    The search ends when a packing reaches the lower bound, or after ``effort`` steps; the best packing found holds every
    piece either way."""
    best, least = best_fit(counts, size), least_sequences(counts, size)
    total = sum(n * many for n, many in counts.items())
    turns = 0
    while counts and effort > 0 and best.total() > least:
        best, effort = _complete(counts, size, total, best, least, turns, effort)
        turns += 1
    return best


def _complete(
    counts: dict[int, int], size: int, total: int, best: Counter[Pattern], least: int, turns: int, effort: int
) -> tuple[Counter[Pattern], int]:
    """The best packing after a pass that turns from the least wasteful filling at most ``turns`` times, and the steps left."""
    left, lengths, done, waste = dict(counts), sorted(counts), [], 0

    def options(turns: int) -> Iterator[tuple[Pattern, int, int]]:
        longest = lengths[-1]
        left[longest] -= 1
        ways = fillings(left, lengths if left[longest] else lengths[:-1], size - longest) or [()]
        left[longest] += 1
        for k in [*range(1, min(len(ways), 4) if turns else 1), 0]:
            pattern = (longest, *ways[k])
            yield pattern, min(left[n] // m for n, m in Counter(pattern).items()), turns - bool(k)

    def change(pattern: Pattern, many: int) -> None:
        for n, k in Counter(pattern).items():
            if not left[n]:
                insort(lengths, n)
            left[n] -= k * many
            if not left[n]:
                del lengths[bisect_left(lengths, n)]

    trail = [options(turns)]
    while trail and effort and best.total() > least:
        effort -= 1
        pattern, many, more = next(trail[-1], ((), 0, 0))
        if not many:
            trail.pop()
            if done:
                pattern, many = done.pop()
                waste -= many * (size - sum(pattern))
                change(pattern, -many)
            continue
        lost = many * (size - sum(pattern))
        if waste + lost > (best.total() - 1) * size - total:
            continue
        change(pattern, many)
        done.append((pattern, many))
        waste += lost
        if not lengths:
            best = Counter()
            for pattern, many in done:
                best[pattern] += many
        trail.append(options(more) if lengths else iter(()))
    return best, effort


def places(patterns: Counter[Pattern]) -> pd.DataFrame:
    """For each length, runs of ranks that patterns take: (length, first, each, sequence, offset).

    Rank r of a run lies in sequence ``sequence + (r - first) // each``, at ``offset + length * ((r - first) % each)``."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, many in sorted(patterns.items()):
        offset = 0
        for length, each in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += many * each
            offset += length * each
        sequence += many
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any more columns) with sequence_id and offset.

    Sequences hold at most ``size`` tokens and have no gaps.  No piece may be
    longer.  Rows equal in doc_id and piece are packed as separate pieces."""
    held = keep(pieces, "pieces")
    counts = {int(r["length"]): int(r["n"]) for r in held.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = held.sparkSession.sparkContext.broadcast({n: g.to_numpy() for n, g in places(plan(counts, size)).groupby("length")})

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        for length, rows in lengths.groupby(lengths).groups.items():
            run, rank = runs.value[length], ranks[rows].to_numpy() - 1
            _, first, each, sequence, offset = run[np.searchsorted(run[:, 1], rank, "right") - 1].T
            out[lengths.index.get_indexer(rows)] = np.stack((sequence + (rank - first) // each, offset + length * ((rank - first) % each)), 1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    slot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 << 8))
    order = F.struct(slot.alias("slot"), *[c for c in held.columns if c != "length"])
    ranked = rank_within(held.withColumn("_order", order), ["length"], ["_order"], slot, "_rank")
    return ranked.withColumn("_at", place("length", "_rank")).select(*held.columns, "_at.sequence_id", "_at.offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
