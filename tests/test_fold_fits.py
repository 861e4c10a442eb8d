"""Fits made for cross-validation agree with the distributed ones and with plain formulas."""

import numpy as np
import pytest
from punctual.operators.models import PRESETS
from punctual.operators.neighbors import near_pairs


@pytest.fixture(scope="module")
def rows():
    """Rows made up for the test: whole-numbered features, so that distances tie often."""
    draw = np.random.default_rng(3)
    x = draw.integers(0, 6, size=(400, 4)).astype(float)
    return x, (x[:, 0] + x[:, 1] + draw.normal(size=400) > 5).astype(float)


@pytest.fixture(scope="module")
def table(spark, rows):
    x, y = rows
    return spark.createDataFrame([(i, int(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))], "id long, label int, features array<double>")


@pytest.mark.parametrize("rows, scale", [(3000, 1), (3000, 1e6), (12, 1)])
def test_neighbours_are_exact_though_few_distances_are_measured(rows, scale):
    draw = np.random.default_rng(5)
    x = np.round(draw.normal(size=(rows, 6)), 1) * [1, 1, 1, 1, 1, scale]  # with many ties
    asked, measured = x[:70] + [0, 0, 0.1, 0, 0, 0], 0
    for start, row, near, squares in near_pairs(asked, x, 9):
        measured += len(row)
        for i in range(row[-1] + 1):
            true = ((asked[start + i] - x) ** 2).sum(axis=1)
            expected = np.flatnonzero(true <= np.sort(true)[8])
            assert np.isin(expected, near[row == i]).all()
            assert (squares[row == i] == true[near[row == i]]).all()
    assert rows < 100 or measured < 70 * rows / 10
