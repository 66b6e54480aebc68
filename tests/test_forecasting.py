"""Forecasts beat the mean of the meter type on later readings, and exist for every row."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterwise.plans.forecasting import fit_forecaster, forecast_readings, has_log
from meterwise.plans.splits import split_readings

SCHEMA = "building_id long, meter string, meter_reading double"


def test_levels_by_hand(spark):
    e = math.e
    train = [(1, "steam", e - 1), (1, "steam", e - 1), (2, "steam", e**4 - 1), (None, None, 0.0), (2, "steam", -5.0)]
    rows = [(1, "steam", None), (9, "steam", None), (None, None, None), (1, "new", None)]
    model = fit_forecaster(spark.createDataFrame(train, SCHEMA), strength=2.0)
    got = [r.prediction for r in model.predict(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()]
    assert [math.log1p(p) for p in got] == pytest.approx([(2 + 2 * 2) / 4, 2, 0, 6 / 4])


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    row = spark.createDataFrame([(1, "steam", 3.0)], SCHEMA)
    assert fit_forecaster(empty).predict(row).first().prediction == 0


def test_error_on_later_readings(spark, medium_dir):
    train, holdout, _ = split_readings(spark, medium_dir)
    forecasts = forecast_readings(spark, medium_dir)
    assert forecasts.columns == ["building_id", "meter", "timestamp", "meter_reading", "prediction"]
    assert forecasts.count() == holdout.count() == forecasts.where("prediction >= 0 and prediction < 1e300").count()
    means = dict(train.where(has_log()).groupBy("meter").agg(F.avg(F.log1p("meter_reading"))).collect())
    rows = forecasts.where(has_log()).collect()
    error = sum((math.log1p(r.prediction) - math.log1p(r.meter_reading)) ** 2 for r in rows)
    plain = sum((means[r.meter] - math.log1p(r.meter_reading)) ** 2 for r in rows)
    assert math.sqrt(error / plain) <= 0.9
