"""Column-level cleaning operators."""

from __future__ import annotations

import pytest

from punctual.operators.cleaning import align_columns, cast_to_int, fill_constant, nonfinite_to_null, select_columns


def test_select_by_name_substring_and_type(spark):
    df = spark.createDataFrame([(1, "a", 2.0, 3)], "warehouse_block_B int, gender string, ratio double, warehouse_block_C int")
    assert select_columns(df, contains="warehouse_block").columns == ["warehouse_block_B", "warehouse_block_C"]
    assert select_columns(df, dtype="int").columns == ["warehouse_block_B", "warehouse_block_C"]
    assert select_columns(df, names=["ratio"]).columns == ["ratio"]


def test_cast_to_int_truncates_and_refuses_missing(spark):
    df = spark.createDataFrame([(True, 2.7, -2.7)], "b boolean, x double, y double")
    row = cast_to_int(df, ["b", "x", "y"]).collect()[0]
    assert (row["b"], row["x"], row["y"]) == (1, 2, -2)
    with pytest.raises(Exception, match="missing value in x"):
        cast_to_int(spark.createDataFrame([(None,)], "x double"), ["x"]).collect()


def test_nonfinite_and_constant_fill(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (None,), (1.5,)], "x double")
    assert [r["x"] for r in nonfinite_to_null(df, ["x"]).collect()] == [None, None, None, None, 1.5]
    assert [r["x"] for r in fill_constant(df, ["x"]).collect()] == [0.0, 0.0, 0.0, 0.0, 1.5]


def test_align_columns_adds_drops_and_orders(spark):
    df = spark.createDataFrame([(1, 2, 3)], "b int, extra int, a int")
    out = align_columns(df, ["a", "b", "c"])
    assert out.columns == ["a", "b", "c"]
    assert tuple(out.collect()[0]) == (3, 1, 0)
