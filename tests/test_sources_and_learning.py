"""CSV sources and exports, and learning checks: models beat chance only when there is signal."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from punctual.functions.hashing import keyed_uniform
from punctual.operators import metrics as M
from punctual.operators.models import PRESETS
from punctual.operators.suite import fit_model
from punctual.plans.common import prepared_training
from punctual.plans.logs import export_leaderboard_csv
from punctual.sources.tables import read_csv_table
from tests.conftest import data_dir


def test_csv_names_become_snake_case_and_exports_keep_order(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "in.csv")
    with open(path, "w") as fh:
        fh.write("ID,Reached.on.Time_Y.N,Cost of the Product\n1,1,200\n2,0,150\n")
    df = read_csv_table(spark, path)
    assert df.columns == ["id", "reached_on_time_y_n", "cost_of_the_product"]
    assert sorted(r["cost_of_the_product"] for r in df.collect()) == [150, 200]
    board = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "model string, rank int")
    export_leaderboard_csv(board, os.path.join(folder, "out"), ["rank"])
    files = [f for f in os.listdir(os.path.join(folder, "out")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(folder, "out", files[0])) as fh:
        assert fh.read().splitlines() == ["model,rank", "a,1", "b,2", "c,3"]


def _validation_auc(spark, name, params, shuffled):
    prepared = prepared_training(spark, data_dir("sf0.01"))
    train = prepared.part("train")
    if shuffled:
        # labels reassigned by a keyed hash: no relation to the features is left
        train = train.withColumn("label", (keyed_uniform(7, "shuffle", "id") < 0.6).cast("int"))
    model = fit_model(name, params, train)
    scored = model.score(prepared.part("validation"), keep=("id", "label")).withColumn("g", F.lit(1))
    return M.roc_auc(scored, ["g"]).collect()[0]["roc_auc"]


def test_models_learn_the_signal_and_not_noise(spark):
    cases = [
        ("logistic_regression", PRESETS["A"]["logistic_regression"]),
        ("gaussian_nb", {}),
        ("decision_tree", PRESETS["A"]["decision_tree"]),
        ("gbt_sampled", dict(PRESETS["A"]["gbt_sampled"], rounds=20)),
    ]
    for name, params in cases:
        real = _validation_auc(spark, name, params, shuffled=False)
        noise = _validation_auc(spark, name, params, shuffled=True)
        assert real > 0.7, (name, real)
        assert abs(noise - 0.5) < 0.08, (name, noise)
