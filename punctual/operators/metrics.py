"""Evaluation of scored rows, grouped so one job evaluates every model.

Input rows carry group columns (for example version and evaluation), the
actual ``label`` (1 = on time, the positive class), a ``score`` and the
model's ``prediction``.  Class-1 precision, recall and F1 use 0 for an empty
denominator.  ROC curves and AUC are exact: rows are first counted per
distinct score, then the counts of lower scores come from the bucketed
running totals, so a group never has to fit in one task.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.operators.ranking import log_bucket, running_totals


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, groups: list[str]) -> DataFrame:
    """groups..., tp, fp, fn, tn, rows over rows with a prediction."""
    rows = scored.where(F.col("prediction").isNotNull())
    lab, pred = F.col("label"), F.col("prediction")
    return rows.groupBy(*groups).agg(
        F.count_if((lab == 1) & (pred == 1)).cast("long").alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).cast("long").alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).cast("long").alias("fn"),
        F.count_if((lab == 0) & (pred == 0)).cast("long").alias("tn"),
    ).withColumn("rows", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))


def confusion_matrix(scored: DataFrame, groups: list[str]) -> DataFrame:
    """groups..., label, prediction, n: all four cells per group, zero-filled."""
    c = confusion_counts(scored, groups)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
    )
    return c.select(*groups, F.explode(cells).alias("_c")).select(
        *groups, F.col("_c.label").cast("int").alias("label"), F.col("_c.prediction").cast("int").alias("prediction"), F.col("_c.n").cast("long").alias("n")
    )


def metrics_from_counts(c: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return c.withColumns(
        {
            "accuracy": _ratio(tp + tn, F.col("rows")),
            "precision": precision,
            "recall": recall,
        }
    ).withColumn("f1", _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def binary_metrics(scored: DataFrame, groups: list[str]) -> DataFrame:
    """groups..., rows, tp, fp, fn, tn, accuracy, precision, recall, f1 (class 1 positive)."""
    m = metrics_from_counts(confusion_counts(scored, groups))
    return m.select(*groups, "rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def classification_report(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Per class precision, recall, f1 and support, plus accuracy, macro and weighted averages."""
    c = confusion_counts(scored, groups)
    tp, fp, fn, tn, rows = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = _ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = (tp + fn), (tn + fp)
    acc = _ratio(tp + tn, rows)

    def wavg(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, rows)

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"), r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    entries = F.array(
        entry("0", p0, r0, f1_0, s0),
        entry("1", p1, r1, f1_1, s1),
        entry("accuracy", F.lit(None), F.lit(None), acc, rows),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows),
        entry("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), rows),
    )
    return c.select(*groups, F.explode(entries).alias("_e")).select(*groups, "_e.row", "_e.precision", "_e.recall", "_e.f1", "_e.support")


def _usable_scores(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("score").isNotNull() & ~F.isnan(F.col("score")))


def score_counts(scored: DataFrame, groups: list[str]) -> DataFrame:
    """groups..., score, pos, neg, before_pos, before_neg (counts at lower scores), P, N."""
    counts = scored.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).cast("long").alias("pos"),
        F.count_if(F.col("label") == 0).cast("long").alias("neg"),
    )
    # read by three branches below, and each would have a model score all rows anew, as would a filter on the scores
    per_score = _usable_scores(counts.persist(StorageLevel.MEMORY_AND_DISK))
    totals = per_score.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    ranked = running_totals(per_score, groups, ["score"], ["pos", "neg"], log_bucket("score", 4096))
    return ranked.join(totals, on=groups)


def roc_auc(scored: DataFrame, groups: list[str]) -> DataFrame:
    """groups..., positives, negatives, roc_auc (ties count half; null without both classes)."""
    sc = score_counts(scored, groups)
    contribution = F.col("pos").cast("double") * (F.col("before_neg").cast("double") + F.lit(0.5) * F.col("neg").cast("double"))
    agg = sc.groupBy(*groups).agg(
        F.first("P").cast("long").alias("positives"),
        F.first("N").cast("long").alias("negatives"),
        F.sum(contribution).alias("_u"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*groups, "positives", "negatives", auc.alias("roc_auc"))


def binned_roc_auc(scored: DataFrame, groups: list[str], bins: int = 1 << 20) -> DataFrame:
    """Approximate AUC from scores binned on a monotone atan scale.

    State per group is bounded by ``bins`` whatever the number of rows; pairs
    falling in one bin count as ties, which bounds the error by half the
    share of positive-negative pairs sharing a bin."""
    usable = _usable_scores(scored)
    t = F.atan(F.col("score")) / F.lit(math.pi) + F.lit(0.5)
    binned = usable.withColumn("_bin", F.least(F.floor(t * F.lit(bins)), F.lit(bins - 1)).cast("long"))
    per_bin = binned.groupBy(*groups, "_bin").agg(
        F.count_if(F.col("label") == 1).cast("long").alias("pos"),
        F.count_if(F.col("label") == 0).cast("long").alias("neg"),
    )
    ranked = running_totals(per_bin, groups, ["_bin"], ["neg"], F.shiftright(F.col("_bin"), 10))
    contribution = F.col("pos").cast("double") * (F.col("before_neg").cast("double") + F.lit(0.5) * F.col("neg").cast("double"))
    agg = ranked.groupBy(*groups).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(contribution).alias("_u"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*groups, "positives", "negatives", auc.alias("roc_auc"))


def roc_curve(scored: DataFrame, groups: list[str], drop_intermediate: bool = True) -> DataFrame:
    """groups..., point, threshold, fpr, tpr.

    Thresholds are the distinct scores, descending; tp and fp count rows at
    or above them.  A point is redundant when the counts at its score equal
    those at the next lower score (zero second difference); the first and
    last points always stay.  (0, 0) with a null threshold is point 0.
    """
    # the per-score table is read by three branches below: keep it rather than recompute
    sc = score_counts(scored, groups).withColumn("_bucket", log_bucket("score", 4096)).persist(StorageLevel.MEMORY_AND_DISK)
    # counts at the next lower distinct score: within the bucket by lead(), across buckets
    # from the top of the next lower non-empty bucket
    w_in = Window.partitionBy(*groups, "_bucket").orderBy(F.col("score").desc())
    sc = sc.withColumn("_next_pos", F.lead("pos").over(w_in)).withColumn("_next_neg", F.lead("neg").over(w_in))
    tops = sc.groupBy(*groups, "_bucket").agg(F.max_by(F.struct("pos", "neg"), F.col("score")).alias("_top"))
    w_b = Window.partitionBy(*groups).orderBy(F.col("_bucket").desc())
    tops = tops.select(*groups, "_bucket", F.lead("_top").over(w_b).alias("_below"))
    sc = sc.join(tops, on=[*groups, "_bucket"])
    next_pos = F.coalesce(F.col("_next_pos"), F.col("_below.pos"))
    next_neg = F.coalesce(F.col("_next_neg"), F.col("_below.neg"))
    is_first = (F.col("before_pos") + F.col("pos") == F.col("P")) & (F.col("before_neg") + F.col("neg") == F.col("N"))
    is_last = next_pos.isNull()
    redundant = (next_pos == F.col("pos")) & (next_neg == F.col("neg"))
    keep = is_first | is_last | ~redundant if drop_intermediate else F.lit(True)
    kept = sc.where(keep).select(
        *groups, "score", "P", "N",
        (F.col("P") - F.col("before_pos")).alias("tp"),
        (F.col("N") - F.col("before_neg")).alias("fp"),
        F.lit(1).cast("long").alias("_one"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    numbered = running_totals(kept, groups, ["score"], ["_one"], log_bucket("score", 4096), prefix="_higher", descending=True)
    points = numbered.select(
        *groups,
        (F.col("_higher_one") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    origin = kept.groupBy(*groups).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        *groups,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points)


def round_half_up(c: Column, digits: int = 4) -> Column:
    """Spark's round() rounds halves away from zero (HALF_UP)."""
    return F.round(c, digits)
