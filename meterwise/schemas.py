"""Declared schemas of the raw input tables.

Inputs are read with these schemas so that a file with extra, missing or
reordered columns is bound by column name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

from meterwise.config import WEATHER_MEASURES

RAW_READINGS = T.StructType(
    [
        T.StructField("building_id", T.LongType()),
        T.StructField("meter", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("meter_reading", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

RAW_REQUESTS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("meter", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

RAW_BUILDINGS = T.StructType(
    [
        T.StructField("building_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("primary_use", T.StringType()),
        T.StructField("square_feet", T.LongType()),
        T.StructField("year_built", T.IntegerType()),
        T.StructField("floor_count", T.IntegerType()),
    ]
)

RAW_WEATHER = T.StructType(
    [T.StructField("site_id", T.LongType()), T.StructField("timestamp", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
)

RAW_SCHEMAS = {
    "meter_readings": RAW_READINGS,
    "meter_requests": RAW_REQUESTS,
    "buildings": RAW_BUILDINGS,
    "weather_train": RAW_WEATHER,
    "weather_test": RAW_WEATHER,
}
