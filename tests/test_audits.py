"""Requests aligned to a logged version's features, weekly drift, and scoring with the model that won."""

from __future__ import annotations

import numpy as np
import pytest

from punctual.functions.features import FEATURE_ORDER
from punctual.plans import audits
from punctual.plans.common import prepared_training
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_weekly_quartiles_equal_numpy(spark, tables):
    base = data_dir(tables)
    got = {(r["field"], r["week"]): r for r in audits.feature_drift_by_week(spark, base).collect()}
    asked = duck(base).sql("SELECT DISTINCT ON (request_id) *, date_trunc('week', received_at)::DATE AS week FROM scoring_requests").df()
    train = prepared_training(spark, base).part_table("train").toPandas()
    assert len(got) == asked["week"].nunique() * 6
    for (field, week), r in got.items():
        values = asked.loc[asked["week"].dt.date == week, field].dropna().to_numpy(float)
        assert r["requests"] == len(values)
        if len(values):
            assert np.allclose([r["p25"], r["p50"], r["p75"]], np.quantile(values, [0.25, 0.5, 0.75]))
        assert r["train_p50"] == np.quantile(train[field], 0.5)
        assert r["outside_train_range"] == ((values < train[field].min()) | (values > train[field].max())).sum()
