"""Write web pages as WARC archives with Spark, and read archives back safely.

Each task writes one archive file.  Equal payloads are stored once: the page
with the largest page_id carries it in a ``response`` record, the others are
``revisit`` records that refer to that one.

An archive is read in splits, so a task can begin anywhere in a file, and a
payload may itself hold the text that starts a record.  Every such place is
therefore only a candidate.  A candidate's headers say where its successor
begins; following these offsets from the start of the file by pointer jumping
keeps exactly the real records.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.context import run_folder
from punctual.llm.common import keep, let

MAGIC = "WARC/1.1\r\n"
LINE, GAP = "\r\n", "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32, as WARC digests are written."""
    letter = lambda bits, shift: F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
    letters = lambda bits: F.concat(*[letter(bits, shift) for shift in (15, 10, 5, 0)])
    part = lambda digest, k: let(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int"), letters)
    return let(F.sha1(data), lambda digest: F.concat(*[part(digest, k) for k in range(8)]))


def _field(name: str, value: Column) -> Column:
    """A header line, left out where the value is null; white space in a value becomes %20."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\s\p{Cntrl}]+", "%20"), F.lit(LINE)), F.lit(""))


def write_pages(pages: DataFrame, folder: str, least: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` as archive files in ``folder``, one record for each row.

    The payload is the html in UTF-8; a null html counts as empty.  Payloads of
    at least ``least`` bytes that are equal are stored once.  Of rows that repeat
    the largest page_id of an equal payload, every one is a response.  A null
    page_id is smaller than any other; where all are null, all are responses."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        base32_sha1(payload.cast("binary")).alias("digest"),
    )
    repeated = keep(
        rows.select("page_id", "digest", F.octet_length("payload").alias("size"))
        .where(F.col("size") >= least)
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.max("page_id").alias("holder"))
        .where("n > 1 and holder is not null")
        .drop("n"),
        "repeated-payloads",
    )
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    block = F.concat(F.lit(HTTP), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MAGIC),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        _field("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("holder").cast("string"), F.lit(">")))),
        _field("X-Payload-Length", F.octet_length("payload").cast("string")),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE),
        block,
    )
    # Spark ends each row with the separator, which is what ends a WARC record.
    rows.join(repeated, "digest", "left").select(record.alias("value")).write.option("lineSep", GAP).text(folder)


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    """(file, block, seq, value): the bytes after each place that looks like a record's start, up to the next."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        "value",
    )


def _parsed(value: Column) -> list[Column]:
    """What a record says and what its payload measures; ``value`` begins after the record's first line."""
    head = F.substring_index(value, GAP, 1)
    header = lambda name: F.nullif(F.regexp_extract(head, rf"(?im)^{name}: *(.*?)\r?$", 1), F.lit(""))
    size = header("Content-Length").cast("long")
    begins = F.octet_length(F.substring_index(value, GAP, 2)) + 4
    ends = F.octet_length(head) + 4 + size
    payload = F.substring(value.cast("binary"), (begins + 1).cast("int"), F.greatest(ends - begins, F.lit(0)).cast("int"))
    page = lambda name: F.regexp_extract(header(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    revisit = header("WARC-Type") == "revisit"
    return [
        ends.alias("ends"),
        header("WARC-Type").alias("record_type"),
        page("WARC-Record-ID").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        page("WARC-Refers-To").alias("refers_to"),
        F.when(revisit, header("X-Payload-Length").cast("long")).otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index(header("WARC-Payload-Digest"), ":", -1)).otherwise(base32_sha1(payload)).alias("payload_digest"),
    ]


def reachable(sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For a file's candidates in order, the place of the record that each belongs to (its own place: a record).

    ``sizes`` are the bytes after each candidate's first line, ``ends`` the bytes from there to the end of its
    content, below 0 where it has no valid headers.  Candidates before any record get -1."""
    offsets = np.concatenate(([0], np.cumsum(sizes + len(MAGIC))[:-1]))
    successors = np.where(ends >= 0, offsets + len(MAGIC) + ends + len(GAP), -1)
    place = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    end = len(offsets)
    jump = np.append(np.where((offsets[place] == successors) & (successors > offsets), place, end), end)
    found = np.zeros(end + 1, bool)
    found[0] = True
    while True:
        before = found.sum()
        found[jump[found]] = True
        jump = jump[jump]
        if found.sum() == before and (jump == end).all():
            break
    return np.maximum.accumulate(np.where(found[:end], np.arange(end), -1))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each real record of the archives in ``folder``: page_id, url, record_type, refers_to and the
    payload's size and digest, measured on what was read (a revisit states those of the page that it refers to).

    What follows a damaged record in its file can't be verified and is left out."""
    scan = _candidates(spark, folder)
    # Text before a file's first candidate is empty unless the file is no archive; so is a file of one row.
    slim = scan.select(
        "file", "block", "seq", F.octet_length("value").alias("size"), F.xxhash64("value").alias("hash"), *_parsed(F.col("value"))
    )

    def follow(key: tuple[Any, ...], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "seq"]).iloc[1:].reset_index(drop=True)
        if rows.empty:
            return rows.assign(record=0, part=0, parts=0)
        owner = reachable(rows["size"].to_numpy(), rows["ends"].fillna(-1).to_numpy().astype(np.int64))
        place = np.arange(len(rows))
        return rows.assign(record=owner, part=place - owner, parts=np.bincount(owner[owner >= 0], minlength=len(rows))[owner])[owner >= 0]

    types = ", ".join(f"{c} {t}" for c, t in slim.dtypes)
    verified = keep(slim.groupBy("file").applyInPandas(follow, f"{types}, record long, part long, parts long"), "archive-records")
    result = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    whole = verified.where("parts = 1").select(*result)
    # Payloads that hold a record's first line come in several parts, which only these records need joined.
    cut = keep(verified.where("parts > 1").select("file", "record", "part", "size", "hash"), "archive-parts")
    parts = (
        _candidates(spark, folder)
        .select("file", "value", F.octet_length("value").alias("size"), F.xxhash64("value").alias("hash"))
        .join(cut, ["file", "size", "hash"])
        .groupBy("file", "record", "part")
        .agg(F.first("value").alias("value"))
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("part", "value"))).alias("parts"))
    )
    joined = parts.select(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value"))
    return whole.union(joined.select(*_parsed(F.col("value"))).select(*result))


def archive(pages: DataFrame, least: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and return the records as read back."""
    folder = run_folder(pages.sparkSession, "archive")
    write_pages(pages, folder, least)
    return read_records(pages.sparkSession, folder)
