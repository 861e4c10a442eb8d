"""Corpus jobs over a folder of tables; each returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import forest, grid_dedup, language, licences, line_dedup, main_text, packing, pieces, ranked_search, secret_scan, simhash, warc
from punctual.llm.common import table


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, tokens and keys."""
    return secret_scan.report(secret_scan.find_secrets(table(spark, folder, "documents")))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    found = line_dedup.dedupe_lines(table(spark, folder, "documents"))
    return found.select("row.doc_id", "removed", F.length("text").cast("long").alias("n_chars"), "text")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from the language model, to measure it."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    trees = language.fit(docs.where(~held_out("doc_id")))
    return language.identify(docs, trees).select(
        F.col("row.doc_id").alias("doc_id"), held_out("row.doc_id").alias("held_out"), "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    pieces = packing.tokenize(table(spark, folder, "documents"), packing.default_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return forest.neighbours(rows, rows.where("vec_id % 20 = 0"))


def text_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether decoding gives its text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode_and_check(table(spark, folder, "documents").select("doc_id", "text"), "text", model)
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "round_trip", "ids")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates each vector has, and which one stands for its group."""
    found = grid_dedup.near_duplicates(table(spark, folder, "embeddings"))
    return found.select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives, and what the archives hold when read back."""
    found = warc.archive(table(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are a known licence, and which hold the notice of one."""
    return licences.scan(table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract(table(spark, folder, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
