"""Scoring requests as a stream, landed and decided exactly once.

Requests are read from Parquet files with a fixed schema, in arrival order (up
to ``FILES_PER_TRIGGER`` files per micro-batch).  A redelivered copy shares its
``request_id`` with the original and may arrive in a later micro-batch, so
deduplication is a streaming ``dropDuplicates`` on ``request_id``: there is no
time window, and nothing is dropped for lateness.  The ids seen so far lie in a
RocksDB state store, on local disk and in the checkpoint, not in executor memory.

Landed requests go to a Parquet file sink, decisions to one folder for each
micro-batch.  After a stop or a crash, a restart from the same checkpoint
resumes where the last complete batch ended, without loss or repeats.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from punctual.context import path_exists, publish
from punctual.operators.scoring import write_outcomes
from punctual.sources.bundle import Bundle
from punctual.sources.tables import REQUEST_COLUMNS, REQUESTS_SCHEMA, FieldDomain

# Bounds a micro-batch; a long backlog is read in few batches, oldest files first.
FILES_PER_TRIGGER = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_glob(base: str, name: str) -> str:
    """A glob matching one table's Parquet file(s), usable as a stream source path."""
    return os.path.join(base, f"{name}.parque[t]")


def request_stream(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Requests from a folder (or glob) of Parquet files, with the fixed request schema."""
    return spark.readStream.schema(REQUESTS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def _start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps the ids it has seen in RocksDB, on local disk and in the checkpoint."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE)
    # a stream takes over the session's settings when it starts
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def land_requests(
    spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Land each request exactly once, all sixteen columns unchanged."""
    deduped = request_stream(spark, source, files_per_trigger).dropDuplicates(["request_id"])
    writer = deduped.select(*REQUEST_COLUMNS).writeStream.format("parquet").outputMode("append").option("path", target)
    return _start(spark, writer, checkpoint, available_now)


def score_request_stream(
    spark: SparkSession,
    source: str,
    bundle: Bundle,
    domains: list[FieldDomain],
    folder: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Decide or reject each request exactly once, with any bundled model.

    Outcomes of micro-batch n go to ``folder``/batch=n; ``read_decisions`` and
    ``read_rejections`` read them.  A batch is written aside and gets its name
    when it is complete, so a batch that runs again after a crash is either
    written anew or left as it is.  Both folders need a file system that renames
    in one step, and they belong together: a new checkpoint needs a new folder.
    """
    if path_exists(spark, folder) and not path_exists(spark, f"{checkpoint}/metadata"):
        raise FileExistsError(f"{folder} holds outcomes of another checkpoint than {checkpoint}")

    def write_batch(requests: DataFrame, number: int) -> None:
        target = f"{folder}/batch={number}"
        if path_exists(spark, target):
            # written before a crash; running it still brings the set of seen ids up to date
            requests.write.format("noop").mode("overwrite").save()
            return
        attempt = f"{folder}/_unfinished/{number}-{uuid.uuid4().hex}"
        write_outcomes(requests, bundle, domains, attempt)
        publish(spark, attempt, target)

    deduped = request_stream(spark, source, files_per_trigger).dropDuplicates(["request_id"])
    return _start(spark, deduped.writeStream.foreachBatch(write_batch), checkpoint, available_now)
