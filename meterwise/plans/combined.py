"""Jobs that build the combined (model-ready) tables and the entry profile.

Each job takes the session and the folder holding the raw tables and
returns a lazy DataFrame; jobs whose purpose is a table write it and return
the written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.config import DEFAULT_LAG_VARS, DEFAULT_MAX_LAG
from meterwise.operators.joins import add_time_segments, align_local_time, broadcast_if_small, combine_data, join_by_building, join_weather
from meterwise.operators.quality import tag_problems
from meterwise.operators.timeseries import site_offsets
from meterwise.session import new_table_path
from meterwise.sources.sinks import checkpointed, write_table
from meterwise.sources.tables import (
    load_buildings,
    load_readings,
    load_requests,
    load_weather_split,
    read_csv_table,
    type_buildings,
    type_readings,
    type_weather,
)


def training_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site clock offsets learned on the training weather."""
    return site_offsets(load_weather_split(spark, data_dir, "train"))


def combined_training_rows(
    spark: SparkSession,
    data_dir: str,
    lag_vars=DEFAULT_LAG_VARS,
    max_lag: int = DEFAULT_MAX_LAG,
    keep_received_at: bool = False,
    with_weather: bool = True,
    with_local_time: bool = True,
    readings: DataFrame | None = None,
) -> DataFrame:
    """Every training reading joined to building, filled weather with lags, and local time.

    ``readings`` are loaded readings to use in place of all of them.

    ``with_weather=False`` or ``with_local_time=False`` leave out those joins
    for jobs that use only reading and building columns; the rows and their
    remaining columns are the same.
    """
    if readings is None:
        readings = load_readings(spark, data_dir)
    if not keep_received_at:
        readings = readings.drop("received_at")
    weather = load_weather_split(spark, data_dir, "train")
    return combine_data(
        readings,
        load_buildings(spark, data_dir),
        weather if with_weather else None,
        site_offsets(weather) if with_local_time else None,
        lag_vars=lag_vars,
        max_lag=max_lag,
    )


def combined_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test request joined like the training rows; offsets still come from training weather."""
    return combine_data(
        load_requests(spark, data_dir),
        load_buildings(spark, data_dir),
        load_weather_split(spark, data_dir, "test"),
        training_offsets(spark, data_dir),
    )


def tagged_training_rows(spark: SparkSession, data_dir: str, **parts) -> DataFrame:
    """Combined training rows with the faulty-meter ``problem_tag``."""
    return tag_problems(combined_training_rows(spark, data_dir, **parts))


def clean_training_rows(spark: SparkSession, data_dir: str, **parts) -> DataFrame:
    """Combined training rows of meters not known to be faulty."""
    return tagged_training_rows(spark, data_dir, **parts).where(F.col("problem_tag") == 0).drop("problem_tag")


def combine_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the combined training table.

    Each task sorts its rows by month to write them. The readings are dealt by month before the joins, while they are
    narrow, in parts of bounded size, so that no task sorts more than such a part.
    """
    readings = load_readings(spark, data_dir).drop("received_at").withColumn("utc_month", F.trunc("timestamp", "MM"))
    rows = combined_training_rows(spark, data_dir, readings=readings.hint("rebalance", "utc_month"))
    return write_by_month(rows.drop("utc_month"), new_table_path(spark, "combined_training"))


def write_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Write combined rows in folders by UTC month, so that jobs on a span of time read its months only."""
    months = rows.withColumn("utc_month", F.trunc("timestamp", "MM"))
    return write_table(months, "combined", path, partition_by=["utc_month"]).drop("utc_month")


def combine_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Write and return the combined training table, read from folders of CSV files as the raw data is delivered.

    The buildings and the weather, which the joins read several times, are parsed once.
    """
    readings = type_readings(read_csv_table(spark, csv_dir, "meter_readings")).drop("received_at")
    buildings = checkpointed(type_buildings(read_csv_table(spark, csv_dir, "buildings")))
    weather = checkpointed(type_weather(read_csv_table(spark, csv_dir, "weather_train")))
    return write_table(combine_data(readings, buildings, weather, site_offsets(weather)), "combined_from_csv")


def combine_test_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the combined test table."""
    return write_table(combined_test_rows(spark, data_dir), "combined_test")


def site_hours(
    spark: SparkSession, data_dir: str, aggregates: list[Column], lag_vars=DEFAULT_LAG_VARS, max_lag: int = DEFAULT_MAX_LAG
) -> DataFrame:
    """Aggregates over the training readings of each site and time, beside the site's filled weather at that time.

    Weather depends on site and hour alone. A job that counts or averages it over readings joins these far fewer rows
    and weighs them by their number of readings. ``aggregates`` may use the columns of the readings, ``problem_tag``
    and the building's attributes. Readings without a site or a time form groups as well, with null weather.
    """
    buildings = load_buildings(spark, data_dir)
    readings = tag_problems(load_readings(spark, data_dir))
    hours = join_by_building(readings, buildings).groupBy("site_id", "timestamp").agg(*aggregates)
    return join_weather(hours, load_weather_split(spark, data_dir, "train"), lag_vars, max_lag)


def weighted_mean(value: str, weight: str) -> Column:
    """Mean of the non-null values of a column, each counting ``weight`` times."""
    return F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(F.when(F.col(value).isNotNull(), F.col(weight))))


def site_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per site and local hour beside mean filled air temperature and its 1-hour lag."""
    sums = [F.count("*").alias("rows"), F.count("meter_reading").alias("values"), F.sum("meter_reading").alias("total")]
    hours = site_hours(spark, data_dir, sums, ["air_temperature"], 1).where("site_id is not null and timestamp is not null")
    hours = hours.join(broadcast_if_small(training_offsets(spark, data_dir)), "site_id")
    return add_time_segments(align_local_time(hours)).groupBy("site_id", "hour").agg(
        F.sum("rows").alias("readings"),
        F.try_divide(F.sum("total"), F.sum("values")).alias("mean_reading"),
        weighted_mean("air_temperature", "rows").alias("mean_air_temperature"),
        weighted_mean("air_temperature_lag_1", "rows").alias("mean_air_temperature_lag_1"),
    )


def forecast_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building meter of the test requests, how many requests each input covers.

    Counts requests with a parsed time, a known building (site), a learned
    clock offset for that site and a filled test-weather hour; a request
    lacking any of these gets nulls in the combined test table, so this shows
    where forecasts will run on missing inputs. One aggregate over the
    combined test rows.
    """
    rows = combined_test_rows(spark, data_dir)
    return rows.groupBy("building_id", "meter").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("timestamp").alias("with_time"),
        F.count("site_id").alias("with_site"),
        F.count("hour_offset").alias("with_offset"),
        F.count_if(F.col("air_temperature").isNotNull() | F.col("wind_speed").isNotNull() | F.col("precip_depth_1_hr").isNotNull()).alias(
            "with_weather"
        ),
    )
