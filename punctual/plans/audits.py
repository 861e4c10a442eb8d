"""Jobs that ask where shipments are late, where models err, and whether their inputs and scores can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.functions import features as feat
from punctual.operators.cleaning import align_columns
from punctual.operators.quantiles import exact_quantiles, long_values
from punctual.operators.training_table import prepare_features
from punctual.plans.common import prepared_training
from punctual.plans.logs import best_model_selection, logged_predictions
from punctual.plans.requests import distinct_requests, validate_requests
from punctual.sources.tables import CATEGORY_INPUTS, LABEL, NUMERIC_INPUTS, FieldDomain, domains_by_field, load_domains, model_versions, shipments

BREAKDOWN = ["warehouse_block", "mode_of_shipment", "product_importance"]


def _allowed_or_other(field: str, domains: list[FieldDomain]) -> Column:
    """The value if the form accepts it exactly as it is, else '(other)'."""
    return F.when(F.col(field).isin(domains_by_field(domains)[field].levels), F.col(field)).otherwise("(other)").alias(field)


def delay_rate_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Late share of every combination of block, mode and importance with all subtotals, and its ratio to the overall share."""
    domains = load_domains(spark, base)
    known = shipments(spark, base).dropDuplicates().where(F.col(LABEL).isin(0, 1))
    cells = known.select(*[_allowed_or_other(c, domains) for c in BREAKDOWN], LABEL).cube(*BREAKDOWN)
    counts = cells.agg(F.count("*").alias("shipments"), F.count_if(F.col(LABEL) == 0).alias("late"))
    shares = counts.select(
        *[F.coalesce(c, F.lit("(all)")).alias(c) for c in BREAKDOWN], "shipments", "late", (F.col("late") / F.col("shipments")).alias("late_share")
    )
    # one row for each combination of the form's values: a small table; the grand total holds the most shipments
    overall = F.max_by("late_share", F.struct("shipments", *[F.col(c) == "(all)" for c in BREAKDOWN])).over(Window.partitionBy(F.lit(0)))
    return shares.withColumn("lift", F.try_divide("late_share", overall))


def evaluation_leakage_audit(spark: SparkSession, base: str) -> DataFrame:
    """How many validation and test scores fall on shipments used in cross-validation, and the accuracy on either side."""
    log = logged_predictions(spark, base)
    seen = log.where("evaluation = 'cv'").select("shipment_id").distinct().withColumn("seen", F.lit(True))
    scored = log.where("evaluation in ('validation', 'test') and prediction is not null").join(seen, "shipment_id", "left")
    right = (F.col("prediction") == F.col("label")).cast("double")
    return scored.groupBy("version_id", "evaluation").agg(
        F.count("*").alias("rows"),
        F.count("seen").alias("seen_rows"),
        (F.count("seen") / F.count("*")).alias("seen_share"),
        F.avg(F.when(F.col("seen"), right)).alias("seen_accuracy"),
        F.avg(F.when(F.col("seen").isNull(), right)).alias("unseen_accuracy"),
    )


def accuracy_by_shipment_segment(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy and share of detected delays of each model version, by the shipment's category values."""
    domains = load_domains(spark, base)
    variants = shipments(spark, base).dropDuplicates().groupBy(F.col("id").alias("shipment_id")).agg(
        F.count("*").alias("variants"), *[F.first(c).alias(c) for c in CATEGORY_INPUTS]
    )
    segments = variants.where("variants = 1").select("shipment_id", *[_allowed_or_other(c, domains) for c in CATEGORY_INPUTS])
    tested = logged_predictions(spark, base).where("evaluation = 'test' and prediction is not null")
    # counted per combination first, so that only small counts are repeated for each field
    counted = tested.join(segments, "shipment_id").groupBy("version_id", *CATEGORY_INPUTS).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == 0).alias("late"),
        F.count_if(F.col("prediction") == F.col("label")).alias("right"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("caught"),
    )
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CATEGORY_INPUTS])).alias("segment")
    return counted.select("*", fields).groupBy("version_id", "segment.field", "segment.value").agg(
        F.sum("rows").alias("rows"),
        F.sum("late").alias("late"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        F.coalesce(F.try_divide(F.sum("caught"), F.sum("late")), F.lit(0.0)).alias("delay_recall"),
    )


def version_feature_alignment(spark: SparkSession, base: str, version_id: int | None = None) -> DataFrame:
    """Valid requests as the feature list of a logged model version, by default the best one; features unknown here are 0."""
    if version_id is None:
        version_id = best_model_selection(spark, base).first()["version_id"]
    version = model_versions(spark, base).where(F.col("version_id") == version_id).first()
    if version is None:
        raise ValueError(f"unknown model version: {version_id}")
    listed = list(version["features"])
    valid = validate_requests(distinct_requests(spark, base), load_domains(spark, base)).where("valid")
    prepared = prepare_features(valid, prepared_training(spark, base).state, keep=["request_id"])
    aligned = align_columns(prepared, ["request_id", *dict.fromkeys(listed)])
    return aligned.select("request_id", F.lit(version_id).cast("long").alias("version_id"), feat.feature_array(listed).alias("features"))


def feature_drift_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles of each numeric input per week of requests, next to those of the train rows, and values outside their range."""
    days = F.floor(F.unix_seconds("received_at") / 86400).cast("int")
    monday = F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))
    asked = distinct_requests(spark, base).withColumn("week", monday)
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in NUMERIC_INPUTS])).alias("input")
    values = asked.select("week", fields).select("week", "input.*")
    quartiles, names = [0.25, 0.5, 0.75], ["p25", "p50", "p75"]
    train = long_values(prepared_training(spark, base).part_table("train"), NUMERIC_INPUTS, name="field")
    reference = exact_quantiles(train, ["field"], quartiles, names=[f"train_{n}" for n in names]).drop("count").join(
        train.groupBy("field").agg(F.min("value").alias("low"), F.max("value").alias("high")), "field"
    )
    # the reference has one row for each input
    counted = values.join(F.broadcast(reference), "field", "left").groupBy("field", "week").agg(
        F.count("value").alias("requests"),
        *[F.first(f"train_{n}").alias(f"train_{n}") for n in names],
        F.count_if((F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))).alias("outside_train_range"),
    )
    weekly = exact_quantiles(values.where("value is not null"), ["field", "week"], quartiles, names=names).drop("count")
    return counted.join(weekly, ["field", "week"], "left").select(
        "field", "week", "requests", *names, *[f"train_{n}" for n in names], "outside_train_range"
    )


# Reference SQL (DuckDB) over the same tables.

_VALUE_SQL = "CASE WHEN list_contains((SELECT allowed FROM field_domains WHERE field = '{0}'), {0}) THEN {0} ELSE '(other)' END AS {0}"

DELAY_RATE_BREAKDOWN_SQL = f"""
WITH s AS (SELECT {", ".join(_VALUE_SQL.format(c) for c in BREAKDOWN)}, {LABEL} AS label
           FROM (SELECT DISTINCT * FROM shipments) WHERE {LABEL} IN (0, 1)),
c AS (SELECT {", ".join(f"coalesce({c}, '(all)') AS {c}" for c in BREAKDOWN)}, count(*) AS shipments, count(*) FILTER (label = 0) AS late
      FROM s GROUP BY CUBE ({", ".join(BREAKDOWN)}))
SELECT *, late / shipments AS late_share, late / shipments / nullif((SELECT avg(1 - label) FROM s), 0) AS lift FROM c
"""

EVALUATION_LEAKAGE_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM prediction_log),
e AS (SELECT *, shipment_id IN (SELECT shipment_id FROM l WHERE evaluation = 'cv') AS seen, (prediction = label)::INT AS hit
      FROM l WHERE evaluation IN ('validation', 'test') AND prediction IS NOT NULL)
SELECT version_id, evaluation, count(*) AS rows, count(*) FILTER (seen) AS seen_rows, avg(seen::INT) AS seen_share,
       avg(hit) FILTER (seen) AS seen_accuracy, avg(hit) FILTER (NOT seen) AS unseen_accuracy
FROM e GROUP BY ALL
"""

ACCURACY_BY_SHIPMENT_SEGMENT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shipments),
s AS (SELECT id, {", ".join(_VALUE_SQL.format(c) for c in CATEGORY_INPUTS)} FROM d
      WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
t AS (SELECT l.version_id, l.label, l.prediction, s.* FROM (SELECT DISTINCT * FROM prediction_log) l JOIN s ON s.id = l.shipment_id
      WHERE evaluation = 'test' AND prediction IS NOT NULL)
SELECT version_id, field, value, count(*) AS rows, count(*) FILTER (label = 0) AS late, avg((prediction = label)::INT) AS accuracy,
       coalesce(avg((prediction = 0)::INT) FILTER (label = 0), 0) AS delay_recall
FROM (UNPIVOT t ON {", ".join(CATEGORY_INPUTS)} INTO NAME field VALUE value) GROUP BY ALL
"""
