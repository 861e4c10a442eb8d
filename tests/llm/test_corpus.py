"""Corpus operators against brute force on small, made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from punctual.llm import blocks, components, forest, grid_dedup, language, licences, line_dedup, packing, pieces, secret_scan, simhash, warc

WORDS = "the of and ship port crate late soon north wind harbour été größer niño".split()
EXTRA = "doc_id long, text string, lang string, key string, fingerprint string, row string, stretches int"


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ed", str(draw.randrange(90))]) for _ in range(words))


def documents(spark, texts, langs=None):
    """Rows with extra columns whose names the operators also use."""
    rows = [(i, t, langs[i] if langs else None, "k", "f", "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, EXTRA)


def empty(spark):
    return spark.createDataFrame([], EXTRA)


# Invented credentials.
SECRETS = [
    'token = "ff60d8d5b1b4efef3e225a79bff96594ffd5a6ec" and é😀 PassWord:abcdefg',
    "token=token: abcdefgh, password==abcde, secret: short",
    "AKIA" + "Q7" * 9 + " AKIAshort " + "0123456789abcdef" * 3,
    "api_key='abcdef' " * 700,
    "",
    None,
    "no secrets here",
]


def spans_by_hand(text: str | None) -> str:
    text = text or ""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_secrets_equal_a_plain_search(spark):
    docs = documents(spark, SECRETS)
    got = {r["doc_id"]: r for r in secret_scan.report(secret_scan.find_secrets(docs.union(docs.limit(1)))).collect()}
    for i, text in enumerate(SECRETS):
        want = spans_by_hand(text)
        assert got[i]["spans"] == want
        assert got[i]["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert got[i]["n_assign"] == want.count("assign")
    assert secret_scan.find_secrets(empty(spark)).count() == 0


def test_redaction_leaves_no_secret_and_other_texts_alone(spark):
    docs = documents(spark, SECRETS)
    clean = secret_scan.redact(docs)
    assert clean.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert got[0] == 'token = "[secret]" and é😀 PassWord:[secret]'
    assert (got[4], got[5], got[6]) == ("", None, "no secrets here")
    assert all(spans_by_hand(t) == "" for t in got.values())


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("(?:abcd|xyz)+1") in ([], [frozenset({"abc", "bcd"}), frozenset({"xyz"})])
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]


def lines_by_hand(texts):
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(" \t\r")]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            window = tuple(lines[i].strip(" \t\r") for i in (a, b, c))
            if window in seen:
                gone |= set(range(a, c + 1))
            seen.add(window)
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def test_repeated_passages_equal_a_plain_search(spark):
    draw = random.Random(3)
    texts = ["\n".join(draw.choice(["a", "b ", " b", "c", "", "d", "e"]) for _ in range(draw.randrange(14))) for _ in range(60)]
    texts += [None, "", "x\ny\nz\n" * 400, "x\ny\nz\nlast"]
    got = {r["id"]: r["text"] for r in line_dedup.dedupe_lines(documents(spark, texts)).select(F.col("row.doc_id").alias("id"), "text").collect()}
    assert [got[i] for i in range(len(texts))] == lines_by_hand(texts)
    assert line_dedup.dedupe_lines(empty(spark)).count() == 0


def test_a_filter_on_the_result_cuts_no_text_twice(spark):
    found = line_dedup.dedupe_lines(documents(spark, ["one\ntwo\nthree"] * 2)).where("removed = 0 or text rlike 'o'").select("text")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_repeated_passages_on_one_or_two_lines(spark):
    sentences = [prose(s, 6 + s % 9) + "." for s in range(40)]
    passage, loose, dense = " ".join(sentences[:7]), prose(77, 60), "".join(map(chr, range(0x4E00, 0x4E78)))
    texts = [passage, passage, "Own start.\n" + passage + "\nOwn end.", prose(50, 30) + ". " + passage + " " + prose(51, 30), loose, loose]
    texts += [passage.replace(". ", ".\n", 1), dense, dense, "\t" + prose(52, 80) + " \r\n  \n" + "".join(map(str, range(1000))) + " end", "Yes. No. Why? " + prose(53, 9), "Yes. No. Why? " + prose(54, 9)]
    found = line_dedup.dedupe_lines(documents(spark, texts)).select(F.col("row.doc_id").alias("id"), "text", "removed")
    got = {r["id"]: r["text"] for r in found.collect()}
    assert (got[0], got[1], got[2], got[4], got[5]) == (passage, "", "Own start.\nOwn end.", loose, "")
    assert sentences[5] not in got[3] and got[3].startswith(prose(50, 30)) and got[3].endswith(prose(51, 30)[-40:])
    assert len(got[6].split()) < len(passage.split()) / 2 and got[8] == "" and all(got[i] == texts[i] for i in (7, 9, 10, 11))
    docs = documents(spark, texts)
    assert docs.where(F.array_join(F.transform(line_dedup.units(F.col("text")), lambda x: F.array_join(x, "")), "\n") != F.col("text")).count() == 0


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(n, near):
    group = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in near:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_fingerprint_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that groups are cut into blocks
    monkeypatch.setattr(simhash, "TILE", 8)
    base = [prose(s, 300) for s in range(12)]
    texts = [t.replace(" ", "  ", k) + " end" * (k % 3) for t in base for k in range(8)] + [None, "", " \t", "One", "one", "a b c", base[0].upper()]
    marks = [fingerprint_by_hand(t) for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 4]
    want = groups_by_hand(len(texts), near)
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == marks
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    kept = simhash.keep_one_each(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want))
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{k: 100 for k in range(101, 160)}}


def test_languages_on_unseen_texts(spark):
    # Invented languages with their own syllables.
    syllables = {"aa": "ka ri to mu shi".split(), "bb": "the ing er on st".split(), "cc": "ção é ñu lo ría".split()}
    draw = random.Random(5)
    speak = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(25))
    langs = [draw.choice(list(syllables)) for _ in range(90)] + [None] * 4
    texts = [speak(x) for x in langs[:90]] + [None, "", "123 !?", speak("cc") * 5000]
    docs = documents(spark, texts, langs)
    trees = language.fit(docs.where("doc_id < 45"))
    got = {r["id"]: r for r in language.identify(docs, trees).select(F.col("row.doc_id").alias("id"), "lang_pred", "score").collect()}
    assert [got[i]["lang_pred"] for i in range(94)] == langs[:90] + ["und"] * 3 + ["cc"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.identify(docs, language.fit(empty(spark))).where("lang_pred <> 'und'").count() == 0


def test_texts_in_no_known_language_go(spark):
    # The last texts are made up: two in languages without a label, one of random letters, one with an invented key.
    draw = random.Random(8)
    other = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 3, "人人生而自由，在尊严和权利上一律平等。" * 9]
    noise = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz   ") for _ in range(900))
    texts = [prose(s, 80) for s in range(120)] + [*other, noise, "key 7844238401328224b64b244acde2 " + prose(500, 12)]
    docs = documents(spark, texts, ["en"] * 60 + ["fr"] * 60 + [None] * 4)
    docs = docs.withColumn("text", F.when(F.col("lang") == "fr", F.translate("text", "aeiou", "éàùôî")).otherwise(F.col("text")))
    kept = {r["doc_id"] for r in corpus_pipeline.in_a_known_language(spark, docs, "").collect()}
    assert kept == {*range(120), 123}


def test_every_labelled_text_teaches(spark):
    # Invented texts: of 700 in one language only one, and only at its end, holds the letters that another text is made of.
    texts = [f"the ship number {i} lies in the port of the north" for i in range(700)] + ["the port " * 4000 + "ωψχφυτσ " * 9]
    trees = language.fit_on_all(documents(spark, texts, ["en"] * len(texts)))
    rare = int.from_bytes("ω".encode() + "ψ".encode()[:1])
    assert [rare in t.symbols[2] for t in trees.halves] == [language.half(texts[-1]) == h for h in (0, 1)]
    counted = documents(spark, [texts[0], texts[-1]], ["en", "xx"])
    assert all(rare in t.symbols[2] for t in language.fit_on_all(counted).halves)


def test_code_length_is_that_of_the_longest_known_context():
    text = "abracadabra"
    keys, n = next(language.byte_strings(text, 2))
    trees = language.ContextTrees.from_counts(["x"], 2, np.zeros(len(keys), int), keys, n)
    data, seen = b"\n\n" + text.encode(), Counter()
    for i in range(2, len(data)):
        for k in range(3):
            seen[data[i - k : i + 1]] += 1

    def bits(context: bytes, symbol: int) -> float:
        after = {key[-1]: m for key, m in seen.items() if len(key) == len(context) + 1 and key[:-1] == context}
        total = sum(after.values()) + len(after)
        if symbol in after:
            return float(np.log2(total / after[symbol]))
        return (float(np.log2(total / len(after))) if after else 0.0) + (bits(context[1:], symbol) if context else 8.0)

    for probe in (text, "cabbage", "zz é"):
        data = b"\n\n" + probe.encode()
        want = sum(bits(data[i - 2 : i], data[i]) for i in range(2, len(data)))
        assert trees.code_lengths(probe)[0] == pytest.approx(want)


def fewest(items, size):
    best = [(0, size)] + [(99, 0)] * ((1 << len(items)) - 1)
    for have, (n, fill) in enumerate(best):
        for i, item in enumerate(items):
            if not have >> i & 1:
                n_, fill_ = best[have]
                best[have | 1 << i] = min(best[have | 1 << i], (n_, fill_ + item) if fill_ + item <= size else (n_ + 1, item))
    return best[-1][0]


def test_packings_are_optimal_on_small_cases():
    draw = random.Random(1)
    for _ in range(150):
        size = draw.choice([10, 17, 30])
        items = [draw.randint(1, size) for _ in range(draw.randrange(9))]
        patterns = packing.plan(Counter(items), size)
        assert sum((Counter({n: k * m for n, k in Counter(p).items()}) for p, m in patterns.items()), Counter()) == Counter(items)
        assert all(sum(p) <= size for p in patterns)
        assert patterns.total() == fewest(items, size) >= packing.least_sequences(Counter(items), size)


def test_packed_pieces_hold_every_token_once(spark):
    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    texts = [prose(s, s * 7) for s in range(40)] + [None, "", "It's ÉTÉ, don't\tstop.<x>", "x" * 9000, "word " * 5000, "Σίγμας İ é"]
    packed = packing.pack(packing.tokenize(documents(spark, texts), path)).toPandas()
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = packed[packed["doc_id"] == i].sort_values("piece")
        assert b"".join(map(bytes, own["ids"])) == np.array(ids, "<u4").tobytes()
        assert own["length"].tolist() == [len(ids[k : k + 4096]) for k in range(0, len(ids), 4096)]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 4096
    assert packing.pack(packing.tokenize(empty(spark), path)).count() == 0


def vectors():
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(300, 8))
    rows[40:80] = rows[0] + draw.normal(size=(40, 8)) * 0.1
    rows[80:90] = rows[1] * np.arange(1, 11)[:, None]
    rows[90:95] = rows[2]
    return rows


# Vectors that take no part.
ODD = [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [1.0, None] * 4), (980, [1.0]), (981, []), (982, [float("inf")] * 8)]


def table_of(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)] + ODD, "vec_id long, embedding array<double>")


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 16)
    rows = vectors()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    groups = groups_by_hand(len(rows), np.argwhere(near).tolist())
    got = {r["vec_id"]: r for r in grid_dedup.near_duplicates(table_of(spark, rows)).collect()}
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.9 * near.sum()
    assert np.mean([got[i]["component_id"] == groups[i] for i in range(len(rows))]) > 0.95
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i, _ in ODD)
    assert grid_dedup.near_duplicates(table_of(spark, rows).limit(0)).count() == 0


def test_neighbours_reach_their_recall(spark):
    rows = vectors()
    table = table_of(spark, rows)
    got = forest.neighbours(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    hits = 0
    for q in range(0, len(rows), 20):
        scores = rows @ rows[q]
        want = sorted((i for i in range(len(rows)) if i != q), key=lambda i: (-scores[i], i))[:20]
        own = got[got["query_id"] == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], scores[own["vec_id"]])
        hits += len(set(want) & set(own["vec_id"]))
    assert hits >= 0.9 * 20 * len(range(0, len(rows), 20)) and set(got["query_id"]) == set(range(0, len(rows), 20))
    assert forest.neighbours(table.limit(0), table.limit(0)).count() == 0
    few = table.where("vec_id < 3")
    assert forest.neighbours(few, few).groupBy("query_id").count().where("count = 2").count() == 3


def test_archives_survive_records_inside_payloads(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in sizes}
    inner = "x" * 2000 + "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n" + "é" * 3000 + "\r\n\r\n"
    rows = [(i, "http://a/ b", inner + str(i % 7) if i % 3 else "plain" * i) for i in range(40)]
    rows += [(None, None, None), (70, None, ""), (71, "u", "\r\n\r\n")]
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    holder = {}
    for i, _, html in rows:
        holder[digest(html)] = max(holder.get(digest(html), -1), -1 if i is None else i)
    want = []
    for i, _, html in rows:
        held = holder[digest(html)]
        want.append((i, len((html or "").encode()), digest(html), "response" if held == i else "revisit", None if held == i else held))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        got = [tuple(r) for r in warc.archive(pages.coalesce(2)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(got, key=str) == sorted(want, key=str)
    assert warc.archive(pages.limit(0)).count() == 0


def test_licences_in_other_spelling(spark):
    mit = "Copyright (c) 2020 Someone\n\n" + licences.MIT.upper().replace("\n", "\r\n  ").replace('"', "''")
    texts = [mit, "Some text.\nreleased under the MIT LICENCE\nLicensed under CC BY-NC 4.0.", licences.MIT + " Not.", None, ""]
    got = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.scan(documents(spark, texts)).collect()}
    assert got == {0: ("MIT", ""), 1: (None, "CC-BY-NC-4.0,MIT"), 2: (None, ""), 3: (None, ""), 4: (None, "")}


MIT_AS_USUAL = """MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def test_licences_in_any_wrapping(spark):
    notice, words = "Copyright (c) 2020 Someone", MIT_AS_USUAL.split()
    own = ["© Someone", "Copyright 2019-2020, Someone", "Copyright The Authors", "Copyright someone, Inc.", "(C) 2020 Someone", "COPYRIGHT <YEAR> <NAME>", "copyright © Someone"]
    texts = [MIT_AS_USUAL.replace(notice, x) for x in [notice, *own]]
    texts += [notice + "\n" + "\n".join(" ".join(x) for x in zip(*[iter(words[:2] + words[6:] + [""] * n)] * n)) for n in range(1, 25)]
    texts += [MIT_AS_USUAL.replace("AUTHORS OR COPYRIGHT HOLDERS", "AUTHORS")]
    got = {r["doc_id"]: r["licence"] for r in licences.scan(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == ["MIT"] * (len(texts) - 1) + [None]


BSD_3 = """BSD 3-Clause License

Copyright (c) 2020, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.

* Neither the name of the copyright holder nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
# Debian and its relatives keep the longer texts here.
LICENCE_FOLDER = "/usr/share/common-licenses"
LICENCE_FILES = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}


def test_whole_licences(spark):
    want = {BSD_3: "BSD-3-Clause", BSD_3.replace("reserved.", "reserved.\r"): "BSD-3-Clause", BSD_3.replace("DISCLAIMED", "GIVEN"): None}
    for name, spdx in LICENCE_FILES.items():
        if os.path.exists(os.path.join(LICENCE_FOLDER, name)):
            with open(os.path.join(LICENCE_FOLDER, name), encoding="utf-8") as file:
                want[file.read()] = spdx
    got = {r["doc_id"]: r["licence"] for r in licences.scan(documents(spark, list(want))).collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())


PIECES = ["", " ", "  two  spaces ", "Hello world", "tab\tline\n", "été größer 你好 😀", "▁marker", "a" * 3000, None]


def test_pieces_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, PIECES + [prose(4, 500)])
    coded = docs.select("text", pieces.encode(docs, "text", path).alias("ids"))
    assert coded.where(~pieces.decode(F.col("ids"), path).eqNullSafe(F.col("text"))).count() == 0


def test_pieces_equal_the_unigram_model_of_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ours = pieces.Unigram(path)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for i, piece in enumerate(model.pieces):
        if piece.type == 1:
            piece.score = ours.scores[i]
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in [t for t in PIECES if t and "▁" not in t] + [prose(s) for s in range(40)]:
        assert ours.encode(text).tolist() == library.encode(text), text


def test_pipeline_on_odd_rows(spark):
    texts = [prose(s, 90) for s in range(20)] + [prose(3, 90), None, "", "123", 'token = "abcdefgh" ' + prose(50)]
    docs = documents(spark, texts, [["en", "fr"][s % 2] for s in range(len(texts))])
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    ids = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(ids) == {*range(20), 24} and ids[24].startswith('token = "[secret]"')
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
    assert {r["doc_id"] for r in packed} == set(ids) and all(0 <= r["ids_crc32"] < 2**32 for r in packed)
