"""Feature importance: features that explain the readings matter, others don't."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from meterwise.plans.importance import encode_levels, feature_importance, permutation_importance
from meterwise.plans.model_inputs import MODEL_FEATURES
from meterwise.sources.sinks import write_table


def test_swapping_a_feature_adds_its_share_of_the_variance(spark):
    draw = random.Random(5)
    rows = [(x := [draw.gauss(0, 1) for _ in range(3)], 3 * x[0] + x[1]) for _ in range(4000)]
    table = spark.createDataFrame(rows, "x array<double>, y double")
    model = LinearRegression(labelCol="y").fit(table.select(array_to_vector("x").alias("features"), "y"))
    got = {r.feature: r for r in permutation_importance(model, table, ["strong", "weak", "none"], group=500).collect()}
    # two independent standard normal values differ by the root of 2 on average
    assert [got[c].importance for c in ("strong", "weak", "none")] == pytest.approx([3 * 2**0.5, 2**0.5, 0], abs=0.2)
    assert {r.rows for r in got.values()} == {4000} and got["none"].error == pytest.approx(0, abs=1e-6)
    assert permutation_importance(model, table.limit(0), ["strong", "weak", "none"]).isEmpty()


def test_levels_of_categories(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0)], "c string, y double")
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "new")], "id int, c string")
    (got,) = encode_levels(train, [rows], "c", "y")
    assert sorted(map(tuple, got.collect())) == [(1, 2.0), (2, 5.0), (3, None)]


def test_repetitive_rows_are_read_by_many_tasks(spark):
    rows = spark.range(20_000).selectExpr("id", "0 as same").coalesce(1)
    back = write_table(rows, "repetitive", rows_per_file=100)
    # opening a file counts as 4 MB, and a task reads up to 128 MB
    assert max(r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()) <= 32 * 100
    assert sorted(r.id for r in back.collect()) == list(range(20_000))


def test_all_model_features_are_ranked(spark, medium_dir):
    got = {r.feature: r.importance for r in feature_importance(spark, medium_dir, trees=5).collect()}
    assert set(got) == {"meter", *MODEL_FEATURES}
    assert max(got, key=got.get) == "building_id"
