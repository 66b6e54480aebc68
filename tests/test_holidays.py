"""Calendars given by the caller, and what holidays change in energy use."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterwise.operators.features import add_day_flags
from meterwise.plans import combined, holidays


@pytest.fixture(scope="module")
def calendar(spark):
    days = [("2016-01-01", "new year"), ("2016-05-02", "made-up day"), ("2016-05-09", "week after"), (None, "no date")]
    return spark.createDataFrame(days * 2, "dt string, name string")


def test_a_calendar_replaces_the_rules_and_repeats_no_row(spark, calendar):
    times = [(dt.datetime(2016, 5, 2, 13),), (dt.datetime(2016, 7, 4),), (None,)]
    rows = spark.createDataFrame(times, "timestamp timestamp_ntz")
    assert sorted(r.is_holiday for r in add_day_flags(rows, calendar).where("timestamp is not null").collect()) == [0, 1]
    assert [r.is_holiday for r in add_day_flags(rows, calendar).where("month(timestamp) = 5").collect()] == [1]
    assert [r.is_holiday for r in add_day_flags(rows).where("month(timestamp) = 7").collect()] == [1]
    assert add_day_flags(rows, calendar).where("timestamp is null").first().is_holiday == 0


def test_holidays_beside_the_ordinary_level(spark, small_dir, calendar):
    rows = combined.clean_training_rows(spark, small_dir, with_weather=False)
    frame = rows.where("meter is not null and timestamp_local is not null and abs(meter_reading) < double('inf')")
    frame = frame.select("building_id", "meter", F.to_date("timestamp_local").alias("dt"), "meter_reading").toPandas()
    free = {dt.date(2016, 1, 1), dt.date(2016, 5, 2), dt.date(2016, 5, 9)}
    expected = {}
    for (day, meter), own in frame[frame.dt.isin(free)].groupby(["dt", "meter"]):
        pairs = []
        for r in own.itertuples():
            near = {day + dt.timedelta(days=7 * k) for k in (-4, -3, -2, -1, 1, 2, 3, 4)} - free
            level = frame[(frame.building_id == r.building_id) & (frame.meter == meter) & frame.dt.isin(near)].meter_reading
            if len(level):
                pairs.append((r.meter_reading, level.mean()))
        if pairs:
            expected[day, meter] = len(pairs), sum(p[0] for p in pairs) / len(pairs), sum(p[1] for p in pairs) / len(pairs)
    got = {(r.dt, r.meter): (r.readings, r.mean_reading, r.ordinary_mean_reading) for r in holidays.holiday_effect(spark, small_dir, calendar).collect()}
    assert got and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())
