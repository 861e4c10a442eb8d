"""Cases at the edge of what the corpus operators take for a word, a letter or a common line."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from punctual.llm import language, line_dedup, packing, pieces


def test_marks_in_a_text_get_the_ids_that_the_tokenizer_gives_them():
    path = packing.default_tokenizer()
    tokenizer, encoder = Tokenizer.from_file(path), packing.CachedEncoder(path)
    for text in ["a <|endoftext|> b.", "<|startoftext|>", "<|endoftex", "It's. Its, its.", "", "É.É,,"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_the_packing_search_beats_best_fit():
    # 6+3+1, 5+5 and so on fill ten exactly, but best-fit puts the 3s beside the 7.
    counts = {7: 1, 6: 2, 5: 2, 3: 3, 4: 2}
    total = sum(n * k for n, k in counts.items())
    best = packing.plan(counts, 10)
    assert sum(n * k for pattern, k in best.items() for n in pattern) == total
    assert best.total() <= packing.best_fit(counts, 10).total() and best.total() >= packing.least_sequences(counts, 10)


def test_numbers_are_no_letters_and_long_texts_teach(spark):
    english, german = "the ship and the port of the north ", "der Hafen und das Schiff aus dem Norden "
    rows = [(i, english * 3 + str(i), "en") for i in range(5)] + [(9, german * 900, "de")] + [(10, english, "en")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language.fit(docs, longest=2000)
    asked = spark.createDataFrame([(1, "½ ² ① 12"), (2, "das Schiff und der Hafen"), (3, "the north port")], "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["lang_pred"] for r in language.identify(asked, trees).collect()}
    assert got == {1: "und", 2: "de", 3: "en"}


def test_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.in_a_known_language(spark, docs, "").count() == 2


def test_common_and_rare_windows_give_the_same_result(spark, monkeypatch):
    lines = [f"line {i} of the text" for i in range(40)]
    texts = ["\n".join(lines[k : k + 12]) for k in range(0, 28, 2)] + ["same\nthree\nlines"] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for common in (1, 20, 1000):  # none, some and all windows count as common
        monkeypatch.setattr(line_dedup, "COMMON", common)
        found.append(sorted((r["row"]["doc_id"], r["text"], r["removed"]) for r in line_dedup.dedupe_lines(docs).collect()))
    assert found[0] == found[1] == found[2]
    assert [text for _, text, _ in found[0][14:]] == ["same\nthree\nlines"] + [""] * 29


def test_pieces_of_every_text_give_it_back(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["two words", "", None, "  é😀\n", "x" * 50_000, "two words"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, note string")
    got = {r["doc_id"]: r for r in pieces.encode_and_check(docs, "text", model).collect()}
    assert all(r["round_trip"] and r["note"] == "r" for r in got.values())
    assert got[2]["ids"] is None and got[1]["ids"] == [] and got[0]["ids"] == got[5]["ids"]
    assert pieces.encode_and_check(docs.limit(0), "text", model).count() == 0
