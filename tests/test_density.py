"""Densities from counted cells stay within their error bound of the exact ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterwise.operators.stats import binned_density, kernel_density
from meterwise.plans.features import reading_density
from meterwise.sources.tables import load_readings


@pytest.mark.parametrize("cells", [4, 64])
def test_error_bound(spark, small_dir, cells):
    rows = load_readings(spark, small_dir).where("meter is not null and meter_reading > -1")
    rows = rows.select("meter", F.log1p("meter_reading").alias("v"))
    exact = {(r.meter, r.point): r for r in kernel_density(rows, "v", ["meter"], 40).collect()}
    found = {(r.meter, r.point): r for r in binned_density(rows, "v", ["meter"], 40, cells).collect()}
    assert found.keys() == exact.keys() and len(found) >= 80
    spread = {r.meter: r.s * r.n**-0.2 for r in rows.groupBy("meter").agg(F.stddev("v").alias("s"), F.count("v").alias("n")).collect()}
    for key, r in exact.items():
        assert found[key].y == pytest.approx(r.y)
        assert abs(found[key].density - r.density) <= 1 / (8 * cells**2 * spread[key[0]] * math.sqrt(2 * math.pi)) + 1e-12


def test_groups_without_a_density(spark):
    rows = [("one", 1.0), ("same", 2.0), ("same", 2.0), ("two", 0.0), ("two", 1.0), ("two", None), ("two", math.inf), ("two", math.nan)]
    table = spark.createDataFrame(rows, "g string, v double")
    got = binned_density(table, "v", ["g"], 5).collect()
    assert [(r.g, r.point) for r in sorted(got, key=lambda r: r.point)] == [("two", k) for k in range(5)]
    assert binned_density(table.where("g = 'two'"), "v", points=5).count() == 5
    assert binned_density(table.limit(0), "v").isEmpty()


def test_densities_of_readings_sum_to_one(spark, small_dir):
    sums = reading_density(spark, small_dir).groupBy("meter").agg((F.sum("density") * (F.max("y") - F.min("y")) / 99).alias("area"))
    assert [r.area for r in sums.collect()] == pytest.approx([1] * sums.count(), abs=0.06)
