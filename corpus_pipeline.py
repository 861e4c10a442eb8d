"""From raw documents to packed training sequences, one stage after another.

Every stage is a function of (spark, docs, folder): it works on all documents
that the stage before it kept, and all but the last return them with the same
columns.  ``run`` writes each stage's result to the shared folder and reads it
back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import language, line_dedup, packing, secret_scan, simhash
from punctual.llm.common import keep, table, with_text


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents go that have no letter, that no language explains better than all others together, or that need far more
    bits than other texts in their language.  Every labelled text teaches, and every one counts for what is usual.

    Where no document names its language, nothing can be learned, and all stay."""
    trees = language.fit_on_all(docs)
    if not trees.languages:
        return docs
    found = keep(language.identify(docs, trees), "languages")
    known = found.where("lang_pred <> 'und' and score >= 0.5")
    return known.where(language.is_written_in(language.usual_bits(found))).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document holds go, and with them the documents that held nothing else."""
    found = line_dedup.dedupe_lines(docs)
    return with_text(found.where("removed = 0 or text is null or text rlike '\\\\S'"), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents, that with the smallest doc_id stays."""
    return simhash.keep_one_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passwords, tokens and keys are masked."""
    return secret_scan.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    pieces = packing.tokenize(docs, packing.default_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language", in_a_known_language),
    ("passages", without_repeated_passages),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"corpus-{name}")
    return docs
