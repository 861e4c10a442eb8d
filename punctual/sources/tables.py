"""Table names, schemas and readers for the shipment workload.

Tables are Parquet files, one per table, in a folder given by the caller.
The scoring form's input fields and their domains come from the small,
fixed ``field_domains`` table; they are read once into a driver-side list
(ten rows that never grow), so rules become literal column expressions.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six integer inputs of a shipment, in form order.
NUMERIC_INPUTS = [
    "customer_care_calls",
    "customer_rating",
    "cost_of_the_product",
    "prior_purchases",
    "discount_offered",
    "weight_in_gms",
]

# The four category inputs of a shipment, in form order.
CATEGORY_INPUTS = ["warehouse_block", "mode_of_shipment", "product_importance", "gender"]

LABEL = "reached_on_time"

# All twelve shipments columns in storage order.
SHIPMENT_COLUMNS = [
    "id",
    "warehouse_block",
    "mode_of_shipment",
    "customer_care_calls",
    "customer_rating",
    "cost_of_the_product",
    "prior_purchases",
    "product_importance",
    "gender",
    "discount_offered",
    "weight_in_gms",
    LABEL,
]

SHIPMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("warehouse_block", T.StringType()),
        T.StructField("mode_of_shipment", T.StringType()),
        T.StructField("customer_care_calls", T.IntegerType()),
        T.StructField("customer_rating", T.IntegerType()),
        T.StructField("cost_of_the_product", T.IntegerType()),
        T.StructField("prior_purchases", T.IntegerType()),
        T.StructField("product_importance", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("discount_offered", T.IntegerType()),
        T.StructField("weight_in_gms", T.IntegerType()),
        T.StructField(LABEL, T.IntegerType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("shipment_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("warehouse_block", T.StringType()),
        T.StructField("mode_of_shipment", T.StringType()),
        T.StructField("customer_care_calls", T.IntegerType()),
        T.StructField("customer_rating", T.IntegerType()),
        T.StructField("cost_of_the_product", T.IntegerType()),
        T.StructField("prior_purchases", T.IntegerType()),
        T.StructField("product_importance", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("discount_offered", T.IntegerType()),
        T.StructField("weight_in_gms", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

REQUEST_COLUMNS = [f.name for f in REQUESTS_SCHEMA.fields]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of the folder ``base``; a given schema skips inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with a header; dotted or spaced names become snake case."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    safe = [c.strip().lower().replace(".", "_").replace(" ", "_") for c in df.columns]
    return df.toDF(*safe)


def shipments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shipments")


def scoring_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scoring_requests")


def prediction_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prediction_log")


def model_versions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_versions")


def feature_weights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feature_weights")


@dataclass(frozen=True)
class FieldDomain:
    """One input field of the scoring form and the values it accepts."""

    field: str
    position: int
    kind: str  # 'category' or 'integer'
    allowed: tuple[str, ...] | None
    min_value: int | None
    max_value: int | None
    default_value: str

    @property
    def levels(self) -> list[str]:
        """Allowed values in code-point order (the order codes and indicators use)."""
        return sorted(self.allowed or ())


def load_domains(spark: SparkSession, base: str) -> list[FieldDomain]:
    """The form's fields in position order (a fixed ten-row table)."""
    rows = read_table(spark, base, "field_domains").orderBy("position").collect()
    return [
        FieldDomain(
            field=r["field"],
            position=int(r["position"]),
            kind=r["kind"],
            allowed=tuple(r["allowed"]) if r["allowed"] is not None else None,
            min_value=r["min_value"],
            max_value=r["max_value"],
            default_value=r["default_value"],
        )
        for r in rows
    ]


def domains_by_field(domains: list[FieldDomain]) -> dict[str, FieldDomain]:
    return {d.field: d for d in domains}
