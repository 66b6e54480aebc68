"""Jobs over site weather: hourly grids, gap filling, lags, clock offsets, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.config import CORRELATION_LAG_VARS, DEFAULT_LAG_VARS, DEFAULT_MAX_LAG, WEATHER_MEASURES
from meterwise.functions.time import shift_hours
from meterwise.operators.features import add_weather_features
from meterwise.operators.joins import broadcast_if_small
from meterwise.operators.quality import null_profile as null_percentages
from meterwise.operators.stats import fit_mean_covariance, mahalanobis_sq
from meterwise.operators.timeseries import (
    add_lags,
    hourly_runs,
    match_grid,
    merged_grid,
    site_offsets,
)
from meterwise.operators.timeseries import fill_weather as fill_hourly_weather
from meterwise.sources.tables import load_weather, load_weather_split

GRID_COLUMNS = ("site_id", "timestamp", *WEATHER_MEASURES)


def hourly_weather_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weather on the complete site-by-hour grid, one row per matching observation."""
    weather = load_weather_split(spark, data_dir, "train")
    return match_grid(weather).select(*GRID_COLUMNS, "filled_in")


def fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled hourly training weather, one row per site and grid hour."""
    return fill_hourly_weather(load_weather_split(spark, data_dir, "train")).select(*GRID_COLUMNS)


def fill_test_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled hourly test weather, by the same rules as the training weather."""
    return fill_hourly_weather(load_weather_split(spark, data_dir, "test")).select(*GRID_COLUMNS)


def weather_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1- to 3-hour lags of temperature, dew point and pressure on the unfilled merged grid."""
    grid = merged_grid(load_weather_split(spark, data_dir, "train"))
    lagged = add_lags(grid.select("site_id", "timestamp", *DEFAULT_LAG_VARS, "filled_in"), DEFAULT_LAG_VARS, DEFAULT_MAX_LAG)
    lag_cols = [f"{v}_lag_{k}" for k in range(1, DEFAULT_MAX_LAG + 1) for v in DEFAULT_LAG_VARS]
    return lagged.select("site_id", "timestamp", *DEFAULT_LAG_VARS, *lag_cols, "filled_in")


def filled_weather_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled training weather with 1- to 3-hour lags of five measures."""
    filled = fill_hourly_weather(load_weather_split(spark, data_dir, "train"))
    base = filled.select("site_id", "timestamp", *CORRELATION_LAG_VARS)
    return add_lags(base, CORRELATION_LAG_VARS, DEFAULT_MAX_LAG)


def learn_site_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the UTC hour of the highest mean temperature and its offset from 14:00."""
    return site_offsets(load_weather_split(spark, data_dir, "train"), ties="first")


def learn_site_offsets_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site offsets with every hour tied for the highest mean temperature kept."""
    return site_offsets(load_weather_split(spark, data_dir, "train"), ties="all")


def hourly_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per site and hour of day on the UTC and the inferred local clock.

    Each observation is expanded to its two (clock, hour) keys in one scan,
    so both clocks come from a single partially aggregated group-by.
    """
    weather = load_weather_split(spark, data_dir, "train").where(
        F.col("timestamp").isNotNull() & F.col("air_temperature").isNotNull()
    )
    offsets = site_offsets(weather.select("site_id", "timestamp", "air_temperature"))
    rows = weather.join(broadcast_if_small(offsets.select("site_id", "hour_offset")), "site_id")
    local = shift_hours(F.col("timestamp"), -F.col("hour_offset"))
    clocks = F.array(
        F.struct(F.lit("utc").alias("clock"), F.hour("timestamp").alias("hour")),
        F.struct(F.lit("local").alias("clock"), F.hour(local).alias("hour")),
    )
    expanded = rows.select("site_id", "air_temperature", F.explode(clocks).alias("k"))
    return expanded.groupBy("site_id", F.col("k.clock").alias("clock"), F.col("k.hour").cast("int").alias("hour")).agg(
        F.avg("air_temperature").alias("mean_air_temperature")
    )


def compare_weather_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of each weather measure per dataset, as a long table."""
    weather = load_weather(spark, data_dir).where(F.col("timestamp").isNotNull())
    daily = weather.groupBy("dataset", F.to_date("timestamp").alias("dt")).agg(
        *[F.avg(m).alias(m) for m in WEATHER_MEASURES]
    )
    return daily.unpivot(["dataset", "dt"], list(WEATHER_MEASURES), "measure", "mean_value")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of missing values per weather column, per dataset."""
    cols = ["site_id", "timestamp", *WEATHER_MEASURES]
    return null_percentages(load_weather(spark, data_dir), cols, by=["dataset"])


def weather_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and site: rows, parsed times, temperatures, first and last time."""
    return load_weather(spark, data_dir).groupBy("dataset", "site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("timestamp").alias("timestamp_count"),
        F.count("air_temperature").alias("air_temperature_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def mahalanobis_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared Mahalanobis distance of (air temperature, wind speed) for every weather row.

    The mean and sample covariance are fitted on the training weather in one
    aggregate; only those six numbers reach the driver, and scoring is a
    column expression over both datasets.
    """
    cols = ["air_temperature", "wind_speed"]
    mean, cov, _ = fit_mean_covariance(load_weather_split(spark, data_dir, "train"), cols)
    rows = load_weather(spark, data_dir).select("dataset", "site_id", "timestamp", *cols)
    return mahalanobis_sq(rows, cols, mean, cov)


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation bins, cyclic wind direction and square-root wind speed per weather row."""
    feats = add_weather_features(load_weather(spark, data_dir))
    return feats.select(
        "dataset", "site_id", "timestamp", "precip_depth_1_hr_bin", "wind_direction_sin", "wind_direction_cos", "wind_speed_sqrt"
    )


def weather_gap_runs(spark: SparkSession, data_dir: str, min_hours: int = 1) -> DataFrame:
    """Per dataset and site, runs of consecutive grid hours without any observation.

    These are the hours the gap fill carries forward; long runs show where
    filled weather is furthest from a real observation.
    """
    parts = []
    for dataset in ("train", "test"):
        grid = merged_grid(load_weather_split(spark, data_dir, dataset))
        missing = grid.where(F.col("filled_in").isNull()).select("site_id", "timestamp")
        runs = hourly_runs(missing, ["site_id"], min_hours=min_hours)
        parts.append(runs.select(F.lit(dataset).alias("dataset"), *runs.columns))
    return parts[0].unionByName(parts[1])
