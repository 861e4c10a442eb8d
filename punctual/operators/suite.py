"""Fitting and scoring the whole classifier suite.

``fit_model`` returns an object with ``score(rows)`` giving (id, label,
score, prediction) for rows with a ``features`` array, whatever the model:
a Spark ML model, the neighbour vote, or the kernel SVM (random Fourier
features, a linear SVM, and Platt scaling fitted on out-of-fold margins).
Suites fit their members from a small thread pool, as Spark ML's own
cross-validator does, so the cluster runs several fits' jobs at once.
"""

from __future__ import annotations

import pickle
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.context import materialize, run_folder
from punctual.operators import models as mdl
from punctual.operators.calibration import fit_platt
from punctual.operators.fold_fits import fit_classes
from punctual.operators.logistic import LogisticModel, fit_logistic
from punctual.operators.neighbors import CellIndex, knn_classify, labelled_references
from punctual.operators.one_task import ROWS, at_most
from punctual.operators.sampling import stratified_folds

# Held-out rows that one task predicts, about.
HELD_ROWS = 20_000


@dataclass
class KnnModel:
    """The neighbour vote keeps its training rows; scoring searches them by an index made once."""

    train: DataFrame
    k: int
    weights: str = "uniform"
    name: str = "knn"

    @cached_property
    def index(self) -> CellIndex:
        return CellIndex(labelled_references(self.train))

    def score(self, rows: DataFrame, keep: tuple[str, ...] = ("id", "label")) -> DataFrame:
        voted = knn_classify(self.index, rows.select("id", "features"), self.k, self.weights)
        return rows.select(*keep).join(voted, on="id").select(
            *keep, F.col("probability").alias("score"), F.col("prediction").cast("int").alias("prediction")
        )


@dataclass
class RbfSvmModel:
    """Kernel SVM approximated by random Fourier features, with Platt probabilities."""

    w: np.ndarray
    b: np.ndarray
    svc: LogisticModel
    platt_a: float | None
    platt_b: float | None
    gamma: float
    name: str = "rbf_svm"

    def margins(self, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        return rows.select(*keep, kernel_margin(self.w, self.b, self.svc).alias("margin"))

    def probability(self, margin: F.Column) -> F.Column:
        if self.platt_a is None:
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(self.platt_a) * margin + F.lit(self.platt_b)))

    def score(self, rows: DataFrame, keep: tuple[str, ...] = ("id", "label")) -> DataFrame:
        m = self.margins(rows, keep)
        return m.select(*keep, self.probability(F.col("margin")).alias("score"), (F.col("margin") > 0).cast("int").alias("prediction"))


def kernel_margin(w: np.ndarray, b: np.ndarray, svc: LogisticModel) -> F.Column:
    """The linear model's margin over the random Fourier features of ``features``."""

    @F.pandas_udf("double")
    def margin(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(mdl.fourier_features(np.stack(features.to_numpy()), w, b) @ svc.coefficients + svc.intercept)

    return margin("features")


def pooled_gamma(train: DataFrame, width: int) -> float:
    """gamma = 1 / (features x variance of all feature values pooled)."""
    var = train.select(F.explode("features").alias("v")).agg(F.var_pop("v").alias("var")).collect()[0]["var"]
    return 1.0 / (width * var) if var else 1.0


def fit_rbf_svm(
    train: DataFrame, C: float = 0.5, dims: int = 256, folds: int = 5, width: int = 19, seed: int = 42, max_iter: int = 100
) -> RbfSvmModel:
    """Only the rows themselves are stored; their random Fourier features, many times as wide, last for one batch."""
    folded = stratified_folds(train.select("id", "features", "label"), folds, shuffle=True, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    gamma = pooled_gamma(folded, width)
    w, b = mdl.random_fourier_weights(width, gamma, dims, seed)

    def fit(rows: DataFrame, start: np.ndarray | None = None) -> LogisticModel:
        lift = partial(mdl.fourier_features, w=w, b=b)
        return fit_logistic(rows, C, dims, max_iter, tol=1e-6, loss="squared_hinge", start=start, lift=lift, keep=False)

    svc = fit(folded)
    known = np.append(svc.coefficients, svc.intercept)

    def out_of_fold(f: int) -> DataFrame:
        part = fit(folded.where(F.col("fold") != f), known)
        return folded.where(F.col("fold") == f).select(F.lit(1).alias("g"), kernel_margin(w, b, part).alias("margin"), "label")

    # the fold fits are independent: run them side by side
    with ThreadPoolExecutor(max_workers=folds) as pool:
        oof = list(pool.map(out_of_fold, range(folds)))
    margins = oof[0]
    for m in oof[1:]:
        margins = margins.unionByName(m)
    platt = fit_platt(margins, ["g"]).collect()[0]
    folded.unpersist()
    return RbfSvmModel(w=w, b=b, svc=svc, platt_a=platt["a"], platt_b=platt["b"], gamma=gamma)


def fit_model(name: str, params: dict, train: DataFrame, scale: bool | None = None):
    """Fit one suite member on (id, features, label) rows."""
    if name == "knn":
        return KnnModel(train=train.select("id", "features", "label"), k=params["k"], weights=params.get("weights", "uniform"))
    if name == "rbf_svm":
        return fit_rbf_svm(train, C=params["C"])
    return mdl.fit_spark_model(name, params, train, scale)


# Rough relative cost of one fit, used to start the longest fits first.
FIT_COST = {"gbt_sampled": 9, "gbt_leaf_budget": 8, "gbt_fixed_depth": 9, "random_forest": 6, "rbf_svm": 6, "knn": 3, "linear_svm": 3}


def fit_suite(train: DataFrame, preset: str, models: list[str] | None = None, parallelism: int = 8, scale: bool | None = None) -> dict:
    """Fit the preset's models on one persisted training table, several at a time, longest first."""
    specs = mdl.PRESETS[preset]
    names = models or list(specs)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    order = sorted(names, key=lambda name: -FIT_COST.get(name, 1))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(fit_model, name, specs[name], train, scale) for name in order}
        return {name: futures[name].result() for name in names}


def score_suite(fitted: dict, rows: DataFrame, keep: tuple[str, ...] = ("id", "label")) -> DataFrame:
    """(model, keep..., score, prediction) for every fitted model, as one table."""
    out = None
    for name, model in fitted.items():
        scored = model.score(rows, keep).select(F.lit(name).alias("model"), *keep, "score", "prediction")
        out = scored if out is None else out.unionByName(scored)
    return out


def cross_validate(
    train: DataFrame,
    preset: str,
    k: int,
    shuffle: bool = True,
    scale: bool = False,
    rebalance=None,
    models: list[str] | None = None,
    seed: int = 42,
    rows: int = ROWS,
) -> DataFrame:
    """(model, fold, accuracy): each fold's model trains on the other folds.

    ``scale`` standardizes inside each training fold (statistics of the fold's
    training rows only, applied to its held-out rows); ``rebalance`` (a
    function of a training-fold table) balances classes inside that fold only,
    so no synthetic row ever crosses into its held-out fold.  All fits run in
    one job, each as one task on at most about ``rows`` rows; every held-out row
    is predicted, in blocks that each meet the fitted model."""
    spark, specs = train.sparkSession, mdl.PRESETS[preset]
    names = models or list(specs)
    fits = len(names) * k
    folded = materialize(stratified_folds(train.select("id", "features", "label"), k, shuffle=shuffle, seed=seed), run_folder(spark, "folds"))
    if rebalance is None:
        others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("fold"))
        learned = folded.select(F.explode(others).alias("fold"), "id", "features", "label")
    else:
        with ThreadPoolExecutor(max_workers=k) as pool:
            parts = list(pool.map(lambda f: rebalance(folded.where(F.col("fold") != f).drop("fold")).withColumn("fold", F.lit(f)), range(k)))
        learned = materialize(reduce(DataFrame.unionByName, parts), run_folder(spark, "balanced-folds"))
    largest = learned.groupBy("fold").count().agg(F.max("count")).first()[0] or 0
    # fit number: the model's place in names times k, plus the fold
    each_model = F.explode(F.sequence(F.col("fold"), F.lit(fits - 1), F.lit(k))).alias("fit")

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part, number = part.sort_values("id"), int(part["fit"].iat[0])
        x, y = np.stack(part["features"].to_numpy()), part["label"].to_numpy(np.float64)
        mean, std = (x.mean(axis=0), x.std(axis=0)) if scale else (0.0, np.ones(x.shape[1]))
        std = np.where(std > 0, std, 1.0)
        name = names[number // k]
        return pd.DataFrame({"fit": [number], "fitted": [pickle.dumps((mean, std, fit_classes(name, specs[name], (x - mean) / std, y)))]})

    def predict(held: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if held.empty or fitted.empty:
            return pd.DataFrame({"fit": [], "right": [], "rows": []})
        mean, std, model = pickle.loads(fitted["fitted"].iat[0])
        found = model.classes((np.stack(held["features"].to_numpy()) - mean) / std)
        return pd.DataFrame({"fit": [fitted["fit"].iat[0]], "right": [int((found == held["label"].to_numpy()).sum())], "rows": [len(held)]})

    tasks = at_most(learned, rows, largest).select(each_model, "id", "features", "label").repartitionById(fits, F.col("fit"))
    fitted = materialize(tasks.groupBy("fit").applyInPandas(fit, "fit int, fitted binary"), run_folder(spark, "fold-fits"))
    blocks = 1 + folded.count() // (k * HELD_ROWS)
    held = folded.select(each_model, F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "features", "label")
    models_in_blocks = fitted.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["fit", "block"]
    met = held.repartition(fits, *keys).groupBy(*keys).cogroup(models_in_blocks.repartition(fits, *keys).groupBy(*keys))
    right = met.applyInPandas(predict, "fit int, right long, rows long").groupBy("fit").agg((F.sum("right") / F.sum("rows")).alias("accuracy"))
    # one row for each model and fold
    results = [(names[r["fit"] // k], r["fit"] % k, r["accuracy"]) for r in right.collect()]
    return spark.createDataFrame(results, "model string, fold int, accuracy double")
