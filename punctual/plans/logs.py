"""Jobs over the logged predictions of past model runs.

``prediction_log`` holds one row per scored shipment per model version and
evaluation (out-of-fold cross-validation, validation, test); repeated writes
share a ``log_id`` and are identical, so they count once.  ``model_versions``
(fixed, a few dozen rows) names each version's model, preset and features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.functions.decisions import confidence_band, decision
from punctual.operators import metrics as M
from punctual.operators.calibration import fit_platt
from punctual.sources.tables import feature_weights, model_versions, prediction_log
from punctual.context import run_folder

GROUPS = ["version_id", "evaluation"]


def logged_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Prediction log with repeated writes counted once."""
    return prediction_log(spark, base).dropDuplicates(["log_id"])


def versions(spark: SparkSession, base: str) -> DataFrame:
    """Model versions (a fixed, small table: safe to broadcast)."""
    return F.broadcast(model_versions(spark, base).select("version_id", "model", "preset", "rebalanced", "features"))


def confusion_matrices(spark: SparkSession, base: str) -> DataFrame:
    """Actual against predicted counts per version and evaluation, all four cells."""
    return M.confusion_matrix(logged_predictions(spark, base), GROUPS)


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 per version and evaluation."""
    return M.binary_metrics(logged_predictions(spark, base), GROUPS)


def classification_reports(spark: SparkSession, base: str) -> DataFrame:
    """Per-class report with accuracy, macro and weighted averages per version and evaluation."""
    return M.classification_report(logged_predictions(spark, base), GROUPS)


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC (ties half) per version and evaluation."""
    return M.roc_auc(logged_predictions(spark, base), GROUPS)


def binned_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC from binned scores: bounded state per group, error far below 0.005."""
    return M.binned_roc_auc(logged_predictions(spark, base), GROUPS)


def roc_curves(spark: SparkSession, base: str) -> DataFrame:
    """ROC points per version and evaluation, redundant points dropped."""
    return M.roc_curve(logged_predictions(spark, base), GROUPS)


def _leaderboard_metrics(spark: SparkSession, base: str, evaluation: str, with_auc: bool) -> DataFrame:
    rows = logged_predictions(spark, base).where(F.col("evaluation") == evaluation)
    m = M.binary_metrics(rows, ["version_id"])
    cols = [M.round_half_up(F.col(c)).alias(c) for c in ("accuracy", "precision", "recall", "f1")]
    out = m.select("version_id", *cols)
    if with_auc:
        auc = M.roc_auc(rows, ["version_id"]).select("version_id", M.round_half_up(F.col("roc_auc")).alias("roc_auc"))
        out = out.join(auc, on="version_id", how="full")
    return out.join(versions(spark, base), on="version_id")


def validation_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Versions ranked by validation ROC AUC (rounded), then model name and version."""
    lb = _leaderboard_metrics(spark, base, "validation", with_auc=True)
    # one row per model version: a small, bounded table
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), "model", "version_id")
    return lb.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "version_id", "model", "preset", "accuracy", "precision", "recall", "f1", "roc_auc",
    )


def test_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Versions ranked by test F1, separately before and after rebalancing."""
    lb = _leaderboard_metrics(spark, base, "test", with_auc=False)
    w = Window.partitionBy("rebalanced").orderBy(F.col("f1").desc(), "model", "version_id")
    return lb.select(
        "rebalanced",
        F.row_number().over(w).cast("int").alias("rank"),
        "version_id", "model", "preset", "accuracy", "precision", "recall", "f1",
    )


def best_model_selection(spark: SparkSession, base: str) -> DataFrame:
    """The top validation version with the ordered feature list its bundle needs."""
    top = validation_leaderboard(spark, base).where(F.col("rank") == 1)
    feats = versions(spark, base).select("version_id", "features")
    return top.join(feats, on="version_id").select("version_id", "model", "preset", "roc_auc", "features")


LEADERBOARD_CSV_SCHEMA = "model string, version_id bigint, accuracy double, precision double, recall double, f1 double, roc_auc double"


def export_leaderboard_csv(leaderboard: DataFrame, path: str, order: list[str]) -> None:
    """Write one CSV file with a header, rows in the given order (one small partition)."""
    leaderboard.orderBy(*order).coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


def leaderboard_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the validation leaderboard as one CSV (best AUC first) and return the file's rows."""
    lb = validation_leaderboard(spark, base)
    path = run_folder(spark, "leaderboard_csv")
    export_leaderboard_csv(
        lb.select("model", "version_id", "accuracy", "precision", "recall", "f1", "roc_auc", "rank"), path, ["rank"]
    )
    back = spark.read.option("header", True).schema(LEADERBOARD_CSV_SCHEMA + ", rank int").csv(path)
    return back.select("model", "version_id", "accuracy", "precision", "recall", "f1", "roc_auc")


def cv_fold_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of every logged cross-validation fold."""
    cv = logged_predictions(spark, base).where(F.col("evaluation") == "cv")
    per_fold = cv.groupBy("version_id", "fold").agg(
        F.count_if(F.col("prediction").isNotNull()).cast("long").alias("rows"),
        F.count_if(F.col("prediction").isNull()).cast("long").alias("failed"),
        F.count_if(F.col("prediction") == F.col("label")).cast("long").alias("correct"),
    )
    acc = F.when(F.col("rows") > 0, F.col("correct").cast("double") / F.col("rows").cast("double"))
    return per_fold.join(versions(spark, base), on="version_id").select(
        "version_id", "model", "preset", "fold", "rows", "failed", "correct", acc.alias("accuracy")
    )


def cv_accuracy_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population std of fold accuracy per version, ranked within preset."""
    folds = cv_fold_accuracy(spark, base).where(F.col("accuracy").isNotNull())
    summary = folds.groupBy("version_id", "model", "preset").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        M.round_half_up(F.avg("accuracy")).alias("mean_accuracy"),
        M.round_half_up(F.stddev_pop("accuracy")).alias("std_accuracy"),
    )
    w = Window.partitionBy("preset").orderBy(F.col("mean_accuracy").desc(), "version_id")
    return summary.withColumn("rank", F.row_number().over(w).cast("int"))


def decision_bands(spark: SparkSession, base: str) -> DataFrame:
    """Serving decision at 0.7 and confidence band of each logged test probability."""
    tests = logged_predictions(spark, base).where(F.col("evaluation") == "test")
    probabilistic = versions(spark, base).where(F.col("model") != "linear_svm").select("version_id")
    rows = tests.join(probabilistic, on="version_id", how="left_semi")
    return rows.select(
        "log_id", "version_id", "shipment_id", "score",
        decision(F.col("score")).alias("decision"),
        confidence_band(F.col("score")).alias("confidence_band"),
    )


def decision_mix_by_version(spark: SparkSession, base: str) -> DataFrame:
    """Counts per version, decision and band, with how many were actually on time."""
    tests = logged_predictions(spark, base).where(F.col("evaluation") == "test")
    probabilistic = versions(spark, base).where(F.col("model") != "linear_svm").select("version_id")
    rows = tests.join(probabilistic, on="version_id", how="left_semi").select(
        "version_id", "label", decision(F.col("score")).alias("decision"), confidence_band(F.col("score")).alias("confidence_band")
    ).where(F.col("decision").isNotNull())
    return rows.groupBy("version_id", "decision", "confidence_band").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col("label") == 1).cast("long").alias("on_time_actual"),
    )


def top_features_per_version(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k features with the highest signed weight per version (ties by name)."""
    fw = feature_weights(spark, base).dropDuplicates(["version_id", "feature"])
    w = Window.partitionBy("version_id").orderBy(F.col("weight").desc(), "feature")
    ranked = fw.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(versions(spark, base).select("version_id", "model"), on="version_id").select(
        "version_id", "model", "rank", "feature", "weight"
    )


def consensus_importance(weights: DataFrame, k: int = 10, normalize: bool = True) -> DataFrame:
    """rank, feature, mean_importance, versions from (version_id, feature, weight) rows.

    Each version with rows is a supporter; absolute weights are divided by
    their sum per supporter (a zero sum leaves zeros), and a supporter that
    lacks a feature counts as 0 in the mean."""
    absw = weights.select("version_id", "feature", F.abs(F.col("weight")).alias("w"))
    if normalize:
        sums = absw.groupBy("version_id").agg(F.sum("w").alias("_sum"))
        absw = absw.join(sums, on="version_id").select(
            "version_id", "feature", F.coalesce(F.try_divide(F.col("w"), F.col("_sum")), F.lit(0.0)).alias("w")
        )
    supporters = absw.select("version_id").distinct().count()
    per_feature = absw.groupBy("feature").agg(F.sum("w").alias("_total"), F.count_distinct("version_id").cast("int").alias("versions"))
    scored = per_feature.select(
        "feature", (F.col("_total") / F.lit(float(max(supporters, 1)))).alias("mean_importance"), "versions"
    )
    w = Window.orderBy(F.col("mean_importance").desc(), "feature")
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "rank", "feature", "mean_importance", "versions"
    )


def consensus_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 features by mean normalized importance over preset-A versions with weights."""
    fw = feature_weights(spark, base).dropDuplicates(["version_id", "feature"])
    preset_a = versions(spark, base).where(F.col("preset") == "A").select("version_id")
    return consensus_importance(fw.join(preset_a, on="version_id", how="left_semi"))


def platt_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Sigmoid p = 1 / (1 + exp(a m + b)) fitted to logged out-of-fold SVM margins per version."""
    cv = logged_predictions(spark, base).where(F.col("evaluation") == "cv")
    svm = versions(spark, base).where(F.col("model") == "linear_svm").select("version_id")
    rows = cv.join(svm, on="version_id", how="left_semi").where(F.col("score").isNotNull() & ~F.isnan("score"))
    return fit_platt(rows.select("version_id", F.col("score").alias("margin"), "label"), ["version_id"])




SERVING_THRESHOLDS = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9]


def threshold_tradeoff(spark: SparkSession, base: str, thresholds: list[float] = SERVING_THRESHOLDS) -> DataFrame:
    """Per version, precision and recall of 'on time' and the share decided on time at each
    serving threshold, from logged test probabilities: the evidence for choosing 0.7.

    Each logged row is expanded once per threshold (a fixed, short list) and the
    counts are aggregated per version and threshold."""
    tests = logged_predictions(spark, base).where(
        (F.col("evaluation") == "test") & F.col("score").isNotNull() & ~F.isnan("score")
    )
    probabilistic = versions(spark, base).where(F.col("model") != "linear_svm").select("version_id")
    rows = tests.join(probabilistic, on="version_id", how="left_semi").select(
        "version_id", "label", "score", F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("threshold")
    )
    on_time = F.col("score") >= F.col("threshold")
    counts = rows.groupBy("version_id", "threshold").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(on_time).cast("long").alias("decided_on_time"),
        F.count_if(on_time & (F.col("label") == 1)).cast("long").alias("tp"),
        F.count_if(F.col("label") == 1).cast("long").alias("positives"),
    )
    return counts.select(
        "version_id",
        "threshold",
        "rows",
        "decided_on_time",
        (F.col("decided_on_time") / F.col("rows")).alias("on_time_share"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("decided_on_time").cast("double")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("positives").cast("double")), F.lit(0.0)).alias("recall"),
    )


def calibration_by_decile(spark: SparkSession, base: str) -> DataFrame:
    """Per version, logged test probabilities cut into ten equal-width bins: rows, mean
    predicted probability and observed on-time share, to check calibration before
    thresholding.  A probability of 1 falls in the last bin."""
    tests = logged_predictions(spark, base).where(
        (F.col("evaluation") == "test") & F.col("score").isNotNull() & ~F.isnan("score")
    )
    probabilistic = versions(spark, base).where(F.col("model") != "linear_svm").select("version_id")
    rows = tests.join(probabilistic, on="version_id", how="left_semi")
    decile = F.greatest(F.lit(0), F.least(F.lit(9), F.floor(F.col("score") * 10))).cast("int")
    return rows.groupBy("version_id", decile.alias("decile")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg("score").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("on_time_share"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_LOG_SQL = "(SELECT DISTINCT * FROM prediction_log)"

_COUNTS_SQL = f"""
SELECT version_id, evaluation,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
FROM {_LOG_SQL} WHERE prediction IS NOT NULL GROUP BY version_id, evaluation
"""

CONFUSION_MATRICES_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT version_id, evaluation, 0 AS label, 0 AS prediction, tn AS n FROM c
UNION ALL SELECT version_id, evaluation, 0, 1, fp FROM c
UNION ALL SELECT version_id, evaluation, 1, 0, fn FROM c
UNION ALL SELECT version_id, evaluation, 1, 1, tp FROM c
"""

_METRICS_SQL = f"""
SELECT version_id, evaluation, tp + fp + fn + tn AS rows, tp, fp, fn, tn,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2.0 * coalesce(tp / nullif(tp + fp, 0), 0) * coalesce(tp / nullif(tp + fn, 0), 0)
                / nullif(coalesce(tp / nullif(tp + fp, 0), 0) + coalesce(tp / nullif(tp + fn, 0), 0), 0), 0) AS f1
FROM ({_COUNTS_SQL})
"""

BINARY_METRICS_SQL = _METRICS_SQL

_AUC_SQL = f"""
WITH s AS (SELECT version_id, evaluation, label, score FROM {_LOG_SQL} WHERE score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT *, rank() OVER (PARTITION BY version_id, evaluation ORDER BY score) AS lo,
             count(*) OVER (PARTITION BY version_id, evaluation, score) AS ties FROM s)
SELECT version_id, evaluation,
       count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
         (sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 END)
          - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
         / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS roc_auc
FROM r GROUP BY version_id, evaluation
"""

ROC_AUC_SQL = _AUC_SQL

ROC_CURVES_SQL = f"""
WITH s AS (SELECT version_id, evaluation, label, score FROM {_LOG_SQL} WHERE score IS NOT NULL AND NOT isnan(score)),
g AS (SELECT version_id, evaluation, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY version_id, evaluation) AS P, sum(neg) OVER (PARTITION BY version_id, evaluation) AS N,
             lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg,
             row_number() OVER w AS i
      FROM g WINDOW w AS (PARTITION BY version_id, evaluation ORDER BY score DESC)),
k AS (SELECT * FROM c WHERE i = 1 OR next_pos IS NULL OR NOT (next_pos = pos AND next_neg = neg))
SELECT version_id, evaluation, CAST(row_number() OVER (PARTITION BY version_id, evaluation ORDER BY score DESC) AS INTEGER) AS point,
       score AS threshold, fp / nullif(N, 0) AS fpr, tp / nullif(P, 0) AS tpr FROM k
UNION ALL
SELECT version_id, evaluation, 0, NULL, CASE WHEN sum(neg) > 0 THEN 0.0 END, CASE WHEN sum(pos) > 0 THEN 0.0 END FROM g GROUP BY ALL
"""

_VALIDATION_SQL = f"""
WITH m AS (SELECT version_id, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision, round(recall, 4) AS recall,
                  round(f1, 4) AS f1 FROM ({_METRICS_SQL}) WHERE evaluation = 'validation'),
a AS (SELECT version_id, round(roc_auc, 4) AS roc_auc FROM ({_AUC_SQL}) WHERE evaluation = 'validation'),
j AS (SELECT coalesce(m.version_id, a.version_id) AS version_id, accuracy, precision, recall, f1, roc_auc FROM m FULL JOIN a USING (version_id))
SELECT CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model, version_id) AS INTEGER) AS rank,
       version_id, model, preset, accuracy, precision, recall, f1, roc_auc
FROM j JOIN model_versions USING (version_id)
"""

VALIDATION_LEADERBOARD_SQL = _VALIDATION_SQL

LEADERBOARD_CSV_EXPORT_SQL = f"SELECT model, version_id, accuracy, precision, recall, f1, roc_auc FROM ({_VALIDATION_SQL})"

BEST_MODEL_SELECTION_SQL = f"""
SELECT v.version_id, v.model, v.preset, v.roc_auc, mv.features
FROM ({_VALIDATION_SQL}) v JOIN model_versions mv USING (version_id) WHERE rank = 1
"""

TEST_LEADERBOARD_SQL = f"""
WITH m AS (SELECT version_id, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision, round(recall, 4) AS recall,
                  round(f1, 4) AS f1 FROM ({_METRICS_SQL}) WHERE evaluation = 'test')
SELECT rebalanced, CAST(row_number() OVER (PARTITION BY rebalanced ORDER BY f1 DESC, model, version_id) AS INTEGER) AS rank,
       version_id, model, preset, accuracy, precision, recall, f1
FROM m JOIN model_versions USING (version_id)
"""

_FOLDS_SQL = f"""
SELECT version_id, model, preset, fold,
       count(*) FILTER (WHERE prediction IS NOT NULL) AS rows,
       count(*) FILTER (WHERE prediction IS NULL) AS failed,
       count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) FILTER (WHERE prediction IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE prediction = label) / count(*) FILTER (WHERE prediction IS NOT NULL) END AS accuracy
FROM {_LOG_SQL} JOIN model_versions USING (version_id) WHERE evaluation = 'cv' GROUP BY version_id, model, preset, fold
"""

CV_FOLD_ACCURACY_SQL = _FOLDS_SQL

CV_ACCURACY_SUMMARY_SQL = f"""
WITH s AS (SELECT version_id, model, preset, CAST(count(*) AS INTEGER) AS folds, round(avg(accuracy), 4) AS mean_accuracy,
                  round(stddev_pop(accuracy), 4) AS std_accuracy
           FROM ({_FOLDS_SQL}) WHERE accuracy IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY preset ORDER BY mean_accuracy DESC, version_id) AS INTEGER) AS rank FROM s
"""

_BANDS_SQL = f"""
SELECT log_id, version_id, shipment_id, score, label,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score >= 0.7 THEN 'on time' ELSE 'delayed' END AS decision,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score > 0.8 THEN 'high' WHEN score > 0.6 THEN 'medium' ELSE 'low' END AS confidence_band
FROM {_LOG_SQL} JOIN model_versions USING (version_id) WHERE evaluation = 'test' AND model <> 'linear_svm'
"""

DECISION_BANDS_SQL = f"SELECT log_id, version_id, shipment_id, score, decision, confidence_band FROM ({_BANDS_SQL})"

DECISION_MIX_BY_VERSION_SQL = f"""
SELECT version_id, decision, confidence_band, count(*) AS n, count(*) FILTER (WHERE label = 1) AS on_time_actual
FROM ({_BANDS_SQL}) WHERE decision IS NOT NULL GROUP BY ALL
"""

TOP_FEATURES_PER_VERSION_SQL = """
SELECT version_id, model, rank, feature, weight FROM (
  SELECT version_id, feature, weight,
         CAST(row_number() OVER (PARTITION BY version_id ORDER BY weight DESC, feature) AS INTEGER) AS rank
  FROM (SELECT DISTINCT version_id, feature, weight FROM feature_weights)
) JOIN model_versions USING (version_id) WHERE rank <= 10
"""

CONSENSUS_FEATURE_IMPORTANCE_SQL = """
WITH w AS (SELECT DISTINCT version_id, feature, abs(weight) AS w FROM feature_weights
           WHERE version_id IN (SELECT version_id FROM model_versions WHERE preset = 'A')),
n AS (SELECT version_id, feature, coalesce(w / nullif(sum(w) OVER (PARTITION BY version_id), 0), 0) AS w FROM w),
f AS (SELECT feature, sum(w) / (SELECT count(DISTINCT version_id) FROM n) AS mean_importance,
             CAST(count(DISTINCT version_id) AS INTEGER) AS versions FROM n GROUP BY feature)
SELECT CAST(row_number() OVER (ORDER BY mean_importance DESC, feature) AS INTEGER) AS rank, feature, mean_importance, versions
FROM f QUALIFY rank <= 10
"""

THRESHOLD_TRADEOFF_SQL = f"""
WITH t AS (SELECT version_id, label, score FROM {_LOG_SQL} JOIN model_versions USING (version_id)
           WHERE evaluation = 'test' AND model <> 'linear_svm' AND score IS NOT NULL AND NOT isnan(score)),
x AS (SELECT version_id, label, score, unnest([{", ".join(f"{t}::DOUBLE" for t in SERVING_THRESHOLDS)}]) AS threshold FROM t)
SELECT version_id, threshold, count(*) AS rows, count(*) FILTER (WHERE score >= threshold) AS decided_on_time,
       count(*) FILTER (WHERE score >= threshold) / count(*) AS on_time_share,
       coalesce(count(*) FILTER (WHERE score >= threshold AND label = 1) / nullif(count(*) FILTER (WHERE score >= threshold), 0), 0) AS precision,
       coalesce(count(*) FILTER (WHERE score >= threshold AND label = 1) / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS recall
FROM x GROUP BY version_id, threshold
"""

CALIBRATION_BY_DECILE_SQL = f"""
SELECT version_id, CAST(greatest(0, least(9, floor(score * 10))) AS INTEGER) AS decile, count(*) AS rows,
       avg(score) AS mean_probability, avg(label::DOUBLE) AS on_time_share
FROM {_LOG_SQL} JOIN model_versions USING (version_id)
WHERE evaluation = 'test' AND model <> 'linear_svm' AND score IS NOT NULL AND NOT isnan(score)
GROUP BY ALL
"""
