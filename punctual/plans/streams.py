"""Streaming jobs run to completion over the request table.

Each job reads ``scoring_requests`` as a stream, runs
until everything available is consumed, and returns what its sinks hold.
Re-running with the same checkpoint folder resumes instead of repeating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.context import run_folder
from punctual.operators.scoring import read_decisions
from punctual.plans.scoring import build_bundle
from punctual.sources.bundle import load_bundle
from punctual.sources.tables import REQUEST_COLUMNS, load_domains
from punctual.streaming.requests import land_requests, score_request_stream, table_glob


def request_intake_dedup(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Land every request exactly once from the request stream; returns the landed table."""
    folder = folder or run_folder(spark, "intake")
    query = land_requests(spark, table_glob(base, "scoring_requests"), f"{folder}/landed", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/landed").select(*REQUEST_COLUMNS)


def streaming_request_scoring(spark: SparkSession, base: str, bundle_folder: str | None = None, folder: str | None = None) -> DataFrame:
    """Score the request stream with a saved bundle; returns the decisions."""
    if bundle_folder is None:
        bundle_folder, _, _ = build_bundle(spark, base)
    bundle = load_bundle(spark, bundle_folder)
    folder = folder or run_folder(spark, "stream_scoring")
    outcomes = f"{folder}/outcomes"
    source = table_glob(base, "scoring_requests")
    score_request_stream(spark, source, bundle, load_domains(spark, base), outcomes, f"{folder}/checkpoint").awaitTermination()
    return read_decisions(spark, outcomes)
