"""The classifier suite on Spark.

Every model takes (id, features array<double>, label) training rows and
scores other rows into (id, label, score, prediction): ``score`` is the
class-1 probability (a signed margin for the linear SVM) and ``prediction``
the model's own default class.  Fits are distributed jobs over the given
rows (Spark ML estimators, and Newton's method for the logistic
regression); only coefficients and small statistics reach the driver.

Three parameter presets (A, B, C) hold each model's hyper-parameters.
Boosted trees are fitted in one task each (operators.boosting), the forest on all rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    NaiveBayes,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.context import run_folder
from punctual.operators.boosting import BoostedTrees, as_one_forest, fit_boosted, padded
from punctual.operators.logistic import LogisticModel, fit_logistic

SEED = 42
# A forest keeps each row's bins and its count in every tree, about 1 KB.
ROWS_IN_A_PART = 100_000
# Growing trees keep about 16 bytes for each row and tree: this many, or 25 trees, grow at once.
ROWS_TIMES_TREES = 100_000_000

# Hyper-parameters of the three presets, per model.
PRESETS: dict[str, dict[str, dict]] = {
    "A": {
        "logistic_regression": {"C": 0.5, "max_iter": 1000},
        "decision_tree": {"max_depth": 8, "min_leaf": 5},
        "random_forest": {"trees": 200, "max_depth": 10, "min_leaf": 5},
        "gaussian_nb": {},
        "knn": {"k": 9, "weights": "uniform"},
        "rbf_svm": {"C": 0.5},
        "gbt_sampled": {"rounds": 500, "rate": 0.05, "depth": 6, "rows": 0.8, "cols": 0.8},
        "gbt_leaf_budget": {"rounds": 500, "rate": 0.05, "depth": 6, "leaves": 20, "cols": 0.8},
        "gbt_fixed_depth": {"rounds": 500, "rate": 0.05, "depth": 6},
    },
    "B": {
        "logistic_regression": {"C": 0.1, "max_iter": 1000},
        "decision_tree": {"max_depth": 6, "min_leaf": 4},
        "random_forest": {"trees": 200, "max_depth": 10, "min_leaf": 3},
        "gaussian_nb": {},
        "knn": {"k": 15, "weights": "uniform"},
        "rbf_svm": {"C": 0.5},
        "gbt_sampled": {"rounds": 200, "rate": 0.05, "depth": 4, "rows": 0.8, "cols": 0.8},
        "gbt_leaf_budget": {"rounds": 200, "rate": 0.05, "depth": 6, "leaves": 20},
        "gbt_fixed_depth": {"rounds": 200, "rate": 0.05, "depth": 6},
    },
    "C": {
        "logistic_regression": {"C": 0.3, "max_iter": 1000},
        "decision_tree": {"max_depth": 5, "min_leaf": 10},
        "random_forest": {"trees": 100, "max_depth": 8, "min_leaf": 5},
        "gaussian_nb": {},
        "knn": {"k": 7, "weights": "distance"},
        "linear_svm": {"C": 0.5, "max_iter": 2000},
        "gbt_sampled": {"rounds": 200, "rate": 0.05, "depth": 4, "rows": 0.7, "cols": 0.7},
        "gbt_leaf_budget": {"rounds": 200, "rate": 0.05, "depth": 4, "leaves": 15, "cols": 0.7},
        "gbt_fixed_depth": {"rounds": 200, "rate": 0.05, "depth": 4},
    },
}

# Models whose features are standardized (train mean, population std) before fitting.
STANDARDIZED = {"logistic_regression", "linear_svm"}


def vectors(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(col)))


def feature_stats(train: DataFrame, width: int, col: str = "features") -> tuple[list[float], list[float]]:
    """Per-position mean and population std of an array<double> column (std 0 -> 1)."""
    aggs = []
    for i in range(width):
        x = F.col(col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).collect()[0]
    means = [float(row[f"m{i}"] or 0.0) for i in range(width)]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(width)]
    return means, stds


def scale_features(df: DataFrame, means: list[float], stds: list[float], col: str = "features") -> DataFrame:
    """(x - mean) / std per position, as JVM-side array arithmetic."""
    m = F.array(*[F.lit(v) for v in means])
    s = F.array(*[F.lit(v) for v in stds])
    scaled = F.transform(F.col(col), lambda x, i: (x - F.element_at(m, i + 1)) / F.element_at(s, i + 1))
    return df.withColumn(col, scaled)


def decision_tree(max_depth: int, min_leaf: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="_vec", labelCol="label", impurity="gini", maxDepth=max_depth, minInstancesPerNode=min_leaf, maxBins=256, seed=SEED
    )


def random_forest(trees: int, max_depth: int, min_leaf: int, width: int, seed: int = SEED) -> RandomForestClassifier:
    """Trees on bootstrap samples that try the square root of all features, rounded down, at each split.

    Each row's place in every tree is kept from level to level; otherwise every level would walk all trees anew, and the
    growing trees would be sent along with its tasks."""
    return RandomForestClassifier(
        featuresCol="_vec", labelCol="label", impurity="gini", numTrees=trees, maxDepth=max_depth, minInstancesPerNode=min_leaf,
        featureSubsetStrategy=str(max(1, math.isqrt(width))), seed=seed, cacheNodeIds=True, checkpointInterval=-1,
    )


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """The same rows dealt and ordered by their values, whatever the cluster: bootstrap samples are drawn by a row's place."""
    parts = max(8, rows.count() // ROWS_IN_A_PART)
    return rows.withColumn("_place", F.xxhash64(*rows.columns)).repartition(parts, "_place").sortWithinPartitions("_place").drop("_place")


def fit_forest(train: DataFrame, params: dict, width: int) -> BoostedTrees:
    """A random forest on all rows of (features, label).

    Large tables grow it a few trees at a time, so that what is kept for each row doesn't fill the executors."""
    rows = in_fixed_order(train).persist(StorageLevel.MEMORY_AND_DISK)
    at_once, grown = max(25, ROWS_TIMES_TREES // max(1, rows.count())), []
    for first in range(0, params["trees"], at_once):
        some = params | {"trees": min(at_once, params["trees"] - first)}
        grown.append(forest_arrays(random_forest(**some, width=width, seed=SEED + 1_000_003 * first).fit(vectors(rows)), train.sparkSession))
    rows.unpersist()
    return as_one_forest(grown)


def forest_arrays(forest: RandomForestClassificationModel, spark: SparkSession) -> BoostedTrees:
    """A forest of Spark ML as arrays, which score rows many times faster and take little memory in each task."""
    folder = run_folder(spark, "forest")
    forest.save(folder)
    split, stats = F.col("nodeData.split"), F.col("nodeData.impurityStats")
    share = F.coalesce(F.get(stats, F.lit(1)), F.lit(0.0)) / F.aggregate(stats, F.lit(0.0), lambda a, b: a + b)
    nodes = spark.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", split["featureIndex"].alias("feature"),
        F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"), share.alias("share"),
    ).toPandas().sort_values(["treeID", "id"])
    trees, count = [], forest.getNumTrees
    for _, tree in nodes.groupby("treeID"):
        itself, leaf = tree["id"].to_numpy(np.int64), (tree["leftChild"] < 0).to_numpy()
        left, right = (np.where(leaf, itself, tree[side]) for side in ("leftChild", "rightChild"))
        trees.append((np.where(leaf, 0, tree["feature"]), np.where(leaf, 0.0, tree["threshold"]), left, right, tree["share"].to_numpy() / count))
    gains = len(trees) * forest.featureImportances.toArray()
    return BoostedTrees(0.0, *padded(trees), gains.tolist(), averaged=True)


def gaussian_nb() -> NaiveBayes:
    return NaiveBayes(featuresCol="_vec", labelCol="label", modelType="gaussian")


def estimator(name: str, params: dict, width: int):
    if name == "decision_tree":
        return decision_tree(params["max_depth"], params["min_leaf"])
    if name == "gaussian_nb":
        return gaussian_nb()
    raise ValueError(f"no Spark ML estimator for model {name!r}")


@dataclass
class FittedModel:
    """A fitted suite member: the Spark ML model plus any scaling it applies first."""

    name: str
    model: object
    means: list[float] | None = None
    stds: list[float] | None = None
    extra: dict = field(default_factory=dict)

    def prepare(self, df: DataFrame) -> DataFrame:
        if self.means is not None:
            df = scale_features(df, self.means, self.stds)
        return vectors(df)

    def score(self, df: DataFrame, keep: list[str] = ("id", "label")) -> DataFrame:
        """(keep..., score, prediction) for rows with a ``features`` array."""
        if isinstance(self.model, (LogisticModel, BoostedTrees)):
            scaled = scale_features(df, self.means, self.stds) if self.means is not None else df
            if self.name == "linear_svm":
                margin = self.model.margin()
                return scaled.select(*keep, margin.alias("score"), (margin > F.lit(0.0)).cast("int").alias("prediction"))
            p = self.model.probability()
            return scaled.select(*keep, p.alias("score"), (p > F.lit(0.5)).cast("int").alias("prediction"))
        out = self.model.transform(self.prepare(df))
        score = vector_to_array(F.col("probability"))[1]
        return out.select(*keep, score.alias("score"), F.col("prediction").cast("int").alias("prediction"))


def fit_spark_model(name: str, params: dict, train: DataFrame, scale: bool | None = None) -> FittedModel:
    """Fit one suite member on (features, label) rows."""
    scale = (name in STANDARDIZED) if scale is None else scale
    means = stds = None
    width = len(train.select("features").first()["features"])
    if scale:
        means, stds = feature_stats(train, width)
        train = scale_features(train, means, stds)
    if name == "logistic_regression":
        model = fit_logistic(train, params["C"], width, max_iter=params.get("max_iter", 100))
        return FittedModel(name=name, model=model, means=means, stds=stds)
    if name == "linear_svm":
        model = fit_logistic(train, params["C"], width, max_iter=params.get("max_iter", 2000), loss="squared_hinge")
        return FittedModel(name=name, model=model, means=means, stds=stds)
    if name.startswith("gbt_"):
        return FittedModel(name=name, model=fit_boosted(train, params), means=means, stds=stds)
    if name == "random_forest":
        return FittedModel(name=name, model=fit_forest(train, params, width), means=means, stds=stds)
    est = estimator(name, params, width)
    model = est.fit(vectors(train))
    return FittedModel(name=name, model=model, means=means, stds=stds)


def coefficient_table(fitted: FittedModel, feature_names: list[str]) -> pd.DataFrame:
    """Linear coefficients in feature order plus '(intercept)' (a small driver-side table)."""
    coef = [float(v) for v in np.asarray(_as_array(fitted.model.coefficients))]
    rows = list(zip(feature_names, coef)) + [("(intercept)", float(fitted.model.intercept))]
    return pd.DataFrame(rows, columns=["feature", "coefficient"])


def importance_rows(fitted: FittedModel, feature_names: list[str]) -> list[tuple[str, float]]:
    """Tree importances or signed linear coefficients; empty for models with neither."""
    m = fitted.model
    if isinstance(m, BoostedTrees):
        return list(zip(feature_names, m.importances))
    if hasattr(m, "featureImportances"):
        return list(zip(feature_names, [float(v) for v in m.featureImportances.toArray()]))
    if hasattr(m, "coefficients"):
        return list(zip(feature_names, [float(v) for v in _as_array(m.coefficients)]))
    return []


def _as_array(v) -> np.ndarray:
    return np.asarray(v.toArray() if hasattr(v, "toArray") else v, dtype=float)


def random_fourier_weights(width: int, gamma: float, dims: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """W ~ N(0, 2 gamma) and b ~ U[0, 2 pi): cos(W x + b) approximates exp(-gamma |x - x'|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dims, width))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dims)
    return w, b


def fourier_features(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each row of ``x`` as sqrt(2 / D) cos(W x + b)."""
    return math.sqrt(2.0 / len(b)) * np.cos(x @ w.T + b)
