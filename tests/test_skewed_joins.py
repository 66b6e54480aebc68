"""Joins to large building tables: hot buildings are spread over tasks and every row is kept."""

from __future__ import annotations

from compare import same_rows
from pyspark.sql import functions as F

from meterwise.operators.joins import hot_keys, salted_join, semi_join_buildings
from meterwise.sources.tables import load_buildings, load_readings


def test_hot_keys_get_salts_by_their_rows(spark):
    rows = spark.createDataFrame([(1,)] * 25 + [(2,)] * 10 + [(3,)] * 11 + [(None,)] * 50, "k long")
    assert sorted(map(tuple, hot_keys(rows, "k", rows_per_task=10).collect())) == [(1, 3), (3, 2)]


def test_salted_join_gives_the_plain_result(spark, odd_dir):
    readings, buildings = load_readings(spark, odd_dir), load_buildings(spark, odd_dir)
    plain = readings.join(buildings, "building_id", "left")
    for rows_per_task in (3, 10**9):
        salted = salted_join(readings, buildings, "building_id", rows_per_task=rows_per_task)
        assert salted.columns == plain.columns
        assert same_rows(salted.collect(), plain.collect())


def test_semi_join_of_many_buildings(spark, small_dir):
    readings, buildings = load_readings(spark, small_dir), load_buildings(spark, small_dir)
    large = F.col("square_feet") > 50_000
    few = semi_join_buildings(readings, buildings, large)
    many = semi_join_buildings(readings, buildings, large, max_rows=0)
    assert few.count() > 0 and same_rows(few.collect(), many.collect())
