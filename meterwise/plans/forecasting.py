"""Forecasts of meter readings from each building's usual level.

The model works on ln(1 + reading), as readings differ between buildings by orders of magnitude. It holds the mean
of each building's meter, drawn towards the mean of all such meters where the building has few readings. Fitting is
one aggregate over the train split, combined map-side.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.joins import join_by_building
from meterwise.plans.splits import split_readings
from meterwise.sources.sinks import checkpointed, write_table
from meterwise.sources.tables import load_requests


def _meter_group() -> Column:
    """The row's meter type; rows without one form a group of their own."""
    return F.coalesce("meter", F.lit(""))


class ReadingForecaster(NamedTuple):
    """Levels of ln(1 + reading) by meter type: ``buildings`` has a row per building, ``usual`` one row for all."""

    buildings: DataFrame
    usual: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``, which is finite and at least 0 on every row."""
        usual = self.usual.select("usual_levels").scalar()
        level = F.coalesce(
            F.try_element_at("levels", _meter_group()), F.try_element_at(usual, _meter_group()), self.usual.select("overall").scalar(), F.lit(0.0)
        )
        joined = join_by_building(rows, self.buildings)
        return joined.select(*(rows[c] for c in rows.columns), F.greatest(F.expm1(level), F.lit(0.0)).alias("prediction"))


def has_log(reading: str = "meter_reading") -> Column:
    """True for readings that have a finite ln(1 + reading)."""
    return (F.col(reading) > -1) & (F.col(reading) < math.inf)


def fit_forecaster(train: DataFrame, strength: float = 5.0) -> ReadingForecaster:
    """Learn levels from loaded readings and save them as tables.

    A building's level counts the mean of its meter type as ``strength`` further readings.
    """
    logs = train.where(has_log()).select("building_id", _meter_group().alias("_meter"), F.log1p("meter_reading").alias("_log"))
    sums = checkpointed(logs.groupBy("building_id", "_meter").agg(F.sum("_log").alias("_sum"), F.count("_log").alias("_n")))
    means = sums.groupBy("_meter").agg(F.sum("_sum").alias("_all"), F.sum("_n").alias("_rows"))
    means = checkpointed(means.withColumn("_mean", F.col("_all") / F.col("_rows")))  # a row per meter type
    usual = means.agg(
        F.map_from_entries(F.collect_list(F.struct("_meter", "_mean"))).alias("usual_levels"),
        F.try_divide(F.sum("_all"), F.sum("_rows")).alias("overall"),
    )
    drawn = (F.col("_sum") + strength * F.col("_mean")) / (F.col("_n") + strength)
    buildings = (
        sums.where(F.col("building_id").isNotNull())
        .join(F.broadcast(means), "_meter")
        .groupBy("building_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("_meter", drawn))).alias("levels"))
    )
    return ReadingForecaster(write_table(buildings, "forecast_building_levels"), write_table(usual, "forecast_usual_levels"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per meter type, the root mean square error of ln(1 + prediction) and the number of readings it is taken over."""
    error = F.log1p("prediction") - F.log1p("meter_reading")
    return forecasts.where(has_log()).groupBy("meter").agg(
        F.count(F.lit(1)).alias("readings"), F.sqrt(F.avg(error * error)).alias("rms_log_error")
    )


def forecast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout split with a model of the train split, and return these forecasts beside the readings.

    The model, the error per meter type and a forecast for every test request (by ``row_id``) are written as tables.
    """
    train, holdout, _ = split_readings(spark, data_dir)
    model = fit_forecaster(train)
    forecasts = write_table(model.predict(holdout), "holdout_forecasts")
    write_table(forecast_errors(forecasts), "forecast_errors")
    write_table(model.predict(load_requests(spark, data_dir)).select("row_id", "prediction"), "request_forecasts")
    return forecasts
