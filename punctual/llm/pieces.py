"""Encode texts as SentencePiece ids by the unigram model, and decode them.

A text becomes the sequence of vocabulary pieces with the highest total log
score (Viterbi).  A double-array trie finds all pieces that begin at a
character.  Spaces are part of the pieces, written there as a marker, and a text
gets one more in front.  Characters that no piece covers become the pieces of
their UTF-8 bytes, so decoding always gives the text back.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
CACHED, WORD = 400_000, 40


class Trie:
    """A double array: the child of ``node`` by ``code`` is ``base[node] + code`` if ``check`` there names ``node``."""

    def __init__(self, keys: dict[tuple[int, ...], int]):
        tree: dict = {}
        for key, value in keys.items():
            at = tree
            for code in key:
                at = at.setdefault(code, {})
            at[0] = value
        self.base, self.check, self.value = [0], [-1], [-1]
        free, todo = 1, [(0, tree)]
        for node, children in todo:
            self.value[node] = children.pop(0, -1)
            if not children:
                continue
            codes = sorted(children)
            while free < len(self.check) and self.check[free] != -1:
                free += 1
            start, tries = max(free - codes[0], 0), 0
            while any(start + c < len(self.check) and self.check[start + c] != -1 or start + c == 0 for c in codes):
                start, tries = start + 1, tries + 1
                if tries > 200:
                    start = len(self.check)
            more = start + codes[-1] + 1 - len(self.check)
            for array, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                array.extend([empty] * more)
            self.base[node] = start
            for code in codes:
                self.check[start + code] = node
                todo.append((start + code, children[code]))
        # Codes begin at 1, so no child lies at a base itself; the margin spares a test of each place's range.
        most = max((key[k] for key in keys for k in range(len(key))), default=0)
        self.check.extend([-1] * (most + 1))


class Unigram:
    """A vocabulary with log scores.  ``scores`` may replace those of the file."""

    def __init__(self, path: str, scores: list[float] | None = None):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        texts = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        own = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = scores or self._log_scores(model, own)
        self.unknown = min(self.scores[i] for i in own) - 10
        self.raw = [bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.replace(MARK, " ").encode() for i, t in enumerate(texts)]
        self.raw = [b"" if model.is_control(i) or model.is_unknown(i) else raw for i, raw in enumerate(self.raw)]
        plain = {i: texts[i].replace(MARK, " ") for i in own}
        self.codes = {c: k for k, c in enumerate(sorted({c for t in plain.values() for c in t}), 1)}
        self.single = {self.codes[t] for t in plain.values() if len(t) == 1}
        self.trie = Trie({tuple(self.codes[c] for c in t): i for i, t in plain.items()})
        # Where no piece has a space after another character, words with the spaces before them are independent.
        joined = any(" " in t.lstrip(" ") for t in plain.values())
        self.words = re.compile("(?s).+" if joined else " *[^ ]+| +")
        self.cache: dict[str, bytes] = {}

    @staticmethod
    def _log_scores(model, own: list[int]) -> list[float]:
        """The file's scores; or, where these are whole numbers and so mere ranks, Zipf's law over the order of pieces."""
        scores = [model.get_score(i) for i in range(model.get_piece_size())]
        if any(scores[i] % 1 for i in own):
            return scores
        total = log(sum(1 / (k + 1) for k in range(len(own))))
        for k, i in enumerate(own):
            scores[i] = -log(k + 1) - total
        return scores

    def best(self, word: str) -> list[int]:
        """Ids of the segmentation with the highest total score; of equal ones, that found first from the left."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        codes = [self.codes.get(c, 0) for c in word]
        n = len(codes)
        total, piece, since = [0.0] + [-1e300] * n, [-1] * (n + 1), [0] * (n + 1)
        for i in range(n):
            here, node = total[i], 0
            for j in range(i, n):
                at = base[node] + codes[j]
                if check[at] != node:
                    break
                node, found = at, value[at]
                if found >= 0 and here + scores[found] > total[j + 1]:
                    total[j + 1], piece[j + 1], since[j + 1] = here + scores[found], found, i
            if codes[i] not in self.single and here + self.unknown > total[i + 1]:
                total[i + 1], piece[i + 1], since[i + 1] = here + self.unknown, -1, i
        ids: list[int] = []
        while n:
            ids += [piece[n]] if piece[n] >= 0 else [self.bytes[b] for b in reversed(word[n - 1].encode("utf-8", "replace"))]
            n = since[n]
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        ids = array("i", self.best(word)).tobytes()
        if len(word) <= WORD:
            if len(self.cache) < CACHED:
                self.cache[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        known = self.cache
        return np.frombuffer(b"".join([known[w] if w in known else self._word(w) for w in self.words.findall(" " + text)]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join([self.raw[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Unigram:
    """One for each Python worker, which runs many tasks."""
    return Unigram(path)


def encode(df: DataFrame, text: str, model: str) -> Column:
    """An array<int> column with the ids of the column ``text``; null for null.  ``model`` is a file that every executor can read,
    whose vocabulary has a piece for every byte."""

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([None if t is None else vocabulary(model).encode(t) for t in batch], dtype=object)

    return ids(df[text])


def decode(ids: Column, model: str) -> Column:
    """The texts of an array<int> column; null for null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if x is None else vocabulary(model).decode(np.asarray(x)) for x in batch], dtype=object)

    return texts(ids)


def encode_and_check(df: DataFrame, text: str, model: str) -> DataFrame:
    """``df`` with its column ``text`` replaced by ``ids`` and ``round_trip``: whether the ids give exactly that text back.

    Both steps run in one worker, which holds the vocabulary once.  A null text has null ids, which give null back."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, texts = vocabulary(model), batch.column(text).to_pylist()
            ids = [None if t is None else words.encode(t) for t in texts]
            same = [t is None or words.decode(i) == t for t, i in zip(texts, ids)]
            kept = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.list_(pa.int32())), pa.array(same)], [*others, "ids", "round_trip"])

    others = [c for c in df.columns if c != text]
    schema = T.StructType([df.schema[c] for c in others]).add("ids", T.ArrayType(T.IntegerType())).add("round_trip", "boolean")
    return df.mapInArrow(code, schema)
