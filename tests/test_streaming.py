"""Exactly-once intake and scoring of a request stream across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from punctual.operators.models import PRESETS, fit_spark_model
from punctual.operators.training_table import FeatureState
from punctual.sources.tables import REQUESTS_SCHEMA, FieldDomain
from punctual.streaming.requests import land_requests

DOMAINS = [
    FieldDomain("warehouse_block", 1, "category", ("A", "B", "C", "D", "F"), None, None, "A"),
    FieldDomain("mode_of_shipment", 2, "category", ("Flight", "Road", "Ship"), None, None, "Flight"),
    FieldDomain("customer_care_calls", 3, "integer", None, 2, 7, "4"),
    FieldDomain("customer_rating", 4, "integer", None, 1, 5, "3"),
    FieldDomain("cost_of_the_product", 5, "integer", None, 90, 320, "200"),
    FieldDomain("prior_purchases", 6, "integer", None, 2, 10, "3"),
    FieldDomain("product_importance", 7, "category", ("low", "medium", "high"), None, None, "low"),
    FieldDomain("gender", 8, "category", ("M", "F"), None, None, "M"),
    FieldDomain("discount_offered", 9, "integer", None, 1, 65, "10"),
    FieldDomain("weight_in_gms", 10, "integer", None, 1000, 8000, "3000"),
]
LEVELS = {d.field: sorted(d.allowed) for d in DOMAINS if d.allowed}


STATE = FeatureState(levels=LEVELS, medians={"cost_to_weight_ratio": 0.05, "care_calls_to_purchases": 1.0})


def _train(spark):
    rows = [(i, [float((i * j) % 7) for j in range(19)], i % 2) for i in range(60)]
    return spark.createDataFrame(rows, "id long, features array<double>, label int")


def _request(i, block="A", mode="Flight", weight=3000):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=i)
    # made-up requests for the test, including one with an unknown block
    return (i, 0 if i % 4 == 0 else 900 + i, "api", t, t, block, mode, 4, 3, 200, 3, "low", "M", 10, weight, None)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, REQUESTS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_intake_lands_each_request_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    first = [_request(i) for i in range(1, 6)] + [_request(3)]
    second = [_request(i) for i in range(6, 9)] + [_request(2), _request(5)]  # redelivered in a later file
    _write(spark, landing, "part1", first)
    q = land_requests(spark, os.path.join(landing, "*"), f"{root}/landed", f"{root}/ck")
    q.awaitTermination()
    _write(spark, landing, "part2", second)
    q = land_requests(spark, os.path.join(landing, "*"), f"{root}/landed", f"{root}/ck")
    q.awaitTermination()
    q = land_requests(spark, os.path.join(landing, "*"), f"{root}/landed", f"{root}/ck")
    q.awaitTermination()
    landed = spark.read.parquet(f"{root}/landed")
    ids = sorted(r["request_id"] for r in landed.collect())
    assert ids == list(range(1, 9))
