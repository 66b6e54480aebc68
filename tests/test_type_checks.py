"""Learned column types: only columns that change their type are checked value by value."""

from __future__ import annotations

from test_plans import plan_text

from meterwise.operators.transformers import ColumnTypesModel


def test_columns_of_the_right_type_are_not_checked(spark):
    table = spark.createDataFrame([(1.5, 7), (None, 8)], "a double, b long")
    got = ColumnTypesModel(columnTypes=["a double", "b tinyint"]).transform(table)
    assert got.dtypes == [("a", "double"), ("b", "tinyint")] and [tuple(r) for r in got.collect()] == [(1.5, 7), (None, 8)]
    assert "column b: " in plan_text(got) and "column a: " not in plan_text(got)
