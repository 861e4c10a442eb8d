"""Correlations from summed moments against numpy, pair by pair."""

from __future__ import annotations

import numpy as np
import pytest

from punctual.operators.profile import correlation_matrix

COLUMNS = ["a", "b", "far", "constant", "partly", "empty"]
SCHEMA = ", ".join(f"{c} double" for c in COLUMNS)


def _rows(n):
    rng = np.random.default_rng(3)
    a = rng.normal(size=n)
    b = np.where(rng.random(n) < 0.3, np.nan, 2 * a + rng.normal(size=n))
    # large numbers close together, and a column that varies only where b is missing
    far = 1.7e9 + 0.01 * a + 0.02 * rng.normal(size=n)
    partly = np.where(np.isnan(b), rng.normal(size=n), 0.1)
    return np.column_stack([a, b, far, np.full(n, 0.1), partly, np.full(n, np.nan)])


@pytest.mark.parametrize("parts", [1, 7])
def test_pairs_equal_numpy_whatever_the_partitioning(spark, parts):
    x = _rows(500)
    x[3, 0] = np.inf
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in x]
    found = {(r["a"], r["b"]): (r["n"], r["r"]) for r in correlation_matrix(spark.createDataFrame(rows, SCHEMA).repartition(parts), COLUMNS).collect()}
    assert len(found) == len(COLUMNS) ** 2
    for i, one in enumerate(COLUMNS):
        for j, other in enumerate(COLUMNS):
            both = x[np.isfinite(x[:, i]) & np.isfinite(x[:, j])][:, [i, j]]
            n, r = found[one, other]
            assert n == len(both)
            assert r == found[other, one][1]
            if len(both) < 2 or (both == both[0]).all(axis=0).any():
                assert r is None
            else:
                centred = both - both.mean(axis=0)
                expected = (centred[:, 0] @ centred[:, 1]) / np.sqrt((centred**2).sum(axis=0).prod())
                assert r == pytest.approx(expected, abs=1e-6 if "far" in (one, other) else 1e-12)


def test_a_table_without_rows_has_all_pairs_and_no_correlation(spark):
    found = correlation_matrix(spark.createDataFrame([], SCHEMA), COLUMNS).collect()
    assert len(found) == len(COLUMNS) ** 2
    assert {(r["n"], r["r"]) for r in found} == {(0, None)}
