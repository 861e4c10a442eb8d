"""From raw shipments to the encoded, split training table.

Steps, each a Spark job over the whole table:

1. Exact duplicate rows count once.
2. A row is quarantined, with every reason, when its label is missing or not
   0/1, any integer input is null, a category is not exactly an allowed value
   of the form, or its id also appears with other values.
3. The remaining rows (one per id) get a stratified train / validation /
   test split from keyed hashes.
4. Codes, indicators and the five derived features are computed; the
   medians that fill undefined ratios are fitted on train rows only.

The fitted state (category levels, medians, feature order) is returned with
the table, so scoring reuses exactly what training used.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions import features as feat
from punctual.functions.rules import field_reason
from punctual.operators.quantiles import exact_quantiles, long_values
from punctual.operators.sampling import stratified_split
from punctual.sources.tables import (
    CATEGORY_INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    FieldDomain,
    domains_by_field,
)

TRAINING_COLUMNS = ["id", *feat.FEATURE_ORDER[:8], *feat.FEATURE_ORDER[8:], "label", "split"]


@dataclass
class FeatureState:
    """Everything fitted on training rows that feature preparation needs."""

    levels: dict[str, list[str]]
    medians: dict[str, float]
    feature_order: list[str] = field(default_factory=lambda: list(feat.FEATURE_ORDER))

    def to_json(self) -> str:
        return json.dumps({"levels": self.levels, "medians": self.medians, "feature_order": self.feature_order})

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        d = json.loads(text)
        return cls(levels=d["levels"], medians=d["medians"], feature_order=d["feature_order"])


def category_levels(domains: list[FieldDomain]) -> dict[str, list[str]]:
    by = domains_by_field(domains)
    return {c: by[c].levels for c in CATEGORY_INPUTS}


def encoded_columns(levels: dict[str, list[str]]) -> list[Column]:
    """Codes for product importance and gender, indicators for block and mode."""
    cols = [feat.category_code(c, levels[c]).alias(c) for c in feat.LABEL_CODED]
    for c in feat.ONE_HOT:
        cols += feat.indicator_columns(c, levels[c])
    return cols


def prepare_features(df: DataFrame, state: FeatureState, keep: list[str]) -> DataFrame:
    """Encode and derive the model features of raw input rows with a fitted state.

    ``keep`` lists pass-through columns (such as the key and the label).
    The numeric inputs pass unchanged; nothing is refitted.
    """
    encoded = df.select(
        *[F.col(c) for c in keep],
        *[F.col(c) for c in NUMERIC_INPUTS],
        *encoded_columns(state.levels),
        *feat.derived_feature_columns(state.medians),
    )
    return encoded.select(*keep, *state.feature_order)


def prepare_request_features(requests: DataFrame, state: FeatureState, keep: list[str] = ("request_id",)) -> DataFrame:
    """keep..., features array<double> in training order, from a fitted state only."""
    prepared = prepare_features(requests, state, keep=list(keep))
    return prepared.select(*keep, F.array(*[F.col(c).cast("double") for c in state.feature_order]).alias("features"))


def possible_reasons(domains: list[FieldDomain]) -> list[Column]:
    """Reasons a deduplicated shipments row cannot enter training, in field order; null where one doesn't apply."""
    parts = [
        F.when(F.col(LABEL).isNull(), F.lit(f"{LABEL}:missing")).when(
            ~F.col(LABEL).isin(0, 1), F.lit(f"{LABEL}:unknown")
        )
    ]
    for d in sorted(domains, key=lambda d: d.position):
        if d.kind == "category":
            parts.append(F.concat(F.lit(d.field + ":"), field_reason(d)))
        else:
            parts.append(F.when(F.col(d.field).isNull(), F.lit(f"{d.field}:missing")))
    parts.append(F.when(F.col("_variants") > 1, F.lit("id:conflicting_rows")))
    return parts


@dataclass
class TrainingBuild:
    table: DataFrame  # TRAINING_COLUMNS
    quarantine: DataFrame  # shipments columns + reasons
    state: FeatureState


def split_valid_rows(shipments: DataFrame, domains: list[FieldDomain], seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(valid rows with label and split, quarantined rows with reasons)."""
    distinct = shipments.dropDuplicates()
    variants = distinct.groupBy("id").agg(F.count(F.lit(1)).alias("_variants"))
    checked, reasons = distinct.join(variants, on="id"), possible_reasons(domains)
    quarantine = checked.withColumn("reasons", F.array_compact(F.array(*reasons))).where(F.size("reasons") > 0).drop("_variants")
    valid = checked.where(F.coalesce(*reasons).isNull()).drop("_variants").withColumn("label", F.col(LABEL).cast("int"))
    # the split counts, ranks and returns these rows: keep them rather than check the table three times
    return stratified_split(valid.persist(StorageLevel.MEMORY_AND_DISK), label="label", key="id", seed=seed), quarantine


def fit_medians(train_rows: DataFrame) -> dict[str, float]:
    """Medians of the defined cost/weight and calls/purchases ratios over the given rows."""
    raw = train_rows.select(
        feat.cost_to_weight_ratio().alias("cost_to_weight_ratio"),
        feat.care_calls_to_purchases().alias("care_calls_to_purchases"),
    )
    q = exact_quantiles(long_values(raw, feat.MEDIAN_FILLED), ["column"], [0.5], names=["median"]).collect()
    found = {r["column"]: r["median"] for r in q}
    return {c: float(found[c]) if found.get(c) is not None else 0.0 for c in feat.MEDIAN_FILLED}


def build_training_table(shipments: DataFrame, domains: list[FieldDomain], seed: int = 42) -> TrainingBuild:
    split_rows, quarantine = split_valid_rows(shipments, domains, seed)
    # read twice (train medians, then the table): keep it rather than recompute the split
    split_rows = split_rows.persist(StorageLevel.MEMORY_AND_DISK)
    medians = fit_medians(split_rows.where(F.col("split") == "train"))
    state = FeatureState(levels=category_levels(domains), medians=medians)
    table = prepare_features(split_rows, state, keep=["id", "label", "split"]).select(*TRAINING_COLUMNS)
    return TrainingBuild(table=table, quarantine=quarantine, state=state)


def with_feature_vector(table: DataFrame, order: list[str] = feat.FEATURE_ORDER) -> DataFrame:
    """(id, features array<double>, label, split) from a training table."""
    return table.select("id", feat.feature_array(order).alias("features"), "label", "split")
