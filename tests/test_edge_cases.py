"""Hand-worked edge cases of the operators.

All readings, buildings and weather rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterwise.functions.codes import decode_meter
from meterwise.functions.features import floor_count_bin, is_holiday, precip_bin
from meterwise.functions.time import parse_timestamp
from meterwise.operators.features import bin_by_edges, learned_edges
from meterwise.operators.joins import combine_data
from meterwise.operators.quality import narrow_type_report, tag_problems
from meterwise.operators.stats import box_summary, correlation_matrix, equal_width_histogram, mahalanobis_sq
from meterwise.operators.timeseries import add_lags, fill_weather, match_grid, site_offsets
from meterwise.plans.splits import time_split

T0 = dt.datetime(2016, 1, 1)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def weather_df(spark, rows):
    schema = "site_id bigint, timestamp timestamp_ntz, air_temperature double, cloud_coverage double, " \
        "dew_temperature double, precip_depth_1_hr double, sea_level_pressure double, wind_direction double, wind_speed double"
    full = [(s, t, a, None, None, p, None, None, None) for s, t, a, p in rows]
    return spark.createDataFrame(full, schema)


def test_parse_timestamp_is_strict(spark):
    df = spark.createDataFrame([("2016-01-01 05:00:00",), ("junk",), (None,), ("2016-02-30 00:00:00",), (" 2016-01-01 05:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [ts(5), None, None, None, None]


def test_decode_meter(spark):
    df = spark.createDataFrame([(0,), (3,), (4,), (-1,), (None,)], "m int")
    assert [r[0] for r in df.select(decode_meter("m")).collect()] == ["electricity", "hotwater", None, None, None]


def test_grid_keeps_repeats_and_drops_between_hours(spark):
    w = weather_df(spark, [(1, ts(3), 1.0, 0.0), (2, ts(24 + 5), 2.0, 0.0), (2, ts(24 + 5.5), 3.0, 0.0)])
    grid = match_grid(w)
    assert grid.count() == 96
    assert grid.where(F.col("filled_in") == 1).count() == 2


def test_fill_seeds_leading_gaps_from_first_hour_mean(spark):
    w = weather_df(spark, [(1, ts(0), 10.0, None), (2, ts(0), 20.0, None), (3, ts(2), 7.0, None)])
    filled = fill_weather(w).where(F.col("site_id") == 3).orderBy("timestamp")
    temps = [r.air_temperature for r in filled.collect()][:4]
    assert temps == [15.0, 15.0, 7.0, 7.0]


def test_fill_without_first_hour_observation(spark):
    w = weather_df(spark, [(1, ts(3), 10.0, None), (2, ts(5), 20.0, None)])
    first = fill_weather(w).where(F.col("timestamp") == ts(0)).collect()
    assert all(r.air_temperature is None for r in first)
    assert all(r.precip_depth_1_hr == 0.0 for r in first)


def test_fill_is_idempotent(spark):
    w = weather_df(spark, [(1, ts(0), 1.0, None), (1, ts(5), None, 2.0), (2, ts(7), 3.0, None)])
    once = fill_weather(w)
    twice = fill_weather(once)
    key = ["site_id", "timestamp"]
    assert sorted(once.collect()) == sorted(twice.select(*once.columns).collect())
    assert once.select(*key).distinct().count() == once.count()


def test_lags_follow_time_not_position(spark):
    df = spark.createDataFrame([(1, ts(0), 1.0), (1, ts(2), 3.0)], "site_id bigint, timestamp timestamp_ntz, v double")
    row = add_lags(df, ["v"], 2).where(F.col("timestamp") == ts(2)).first()
    assert row.v_lag_1 is None and row.v_lag_2 == 1.0


def test_offsets_put_peaks_at_local_two_pm(spark):
    rows = []
    for day in range(3):
        for h in range(24):
            rows.append((1, ts(24 * day + h), 30.0 if h == 19 else 10.0, None))
            rows.append((2, ts(24 * day + h), 30.0 if h == 2 else 10.0, None))
    off = {r.site_id: r.hour_offset for r in site_offsets(weather_df(spark, rows)).collect()}
    assert off == {1: 5, 2: -12}


def test_offset_ties(spark):
    rows = [(1, ts(h), 20.0 if h in (13, 15) else 5.0, None) for h in range(24)]
    w = weather_df(spark, rows)
    assert [r.hour_offset for r in site_offsets(w).collect()] == [-1]
    assert sorted(r.hour_offset for r in site_offsets(w, ties="all").collect()) == [-1, 1]


def test_time_split_cutoff(spark):
    df = spark.createDataFrame([(ts(h), 0) for h in range(10)], "timestamp timestamp_ntz, problem_tag int")
    train, holdout, cutoff = time_split(df)
    assert train.count() == 8 and holdout.count() == 2
    assert holdout.agg(F.min("timestamp")).first()[0] == ts(8)


def test_unknown_building_keeps_its_row(spark):
    readings = spark.createDataFrame([(99, "steam", ts(0), 1.0)], "building_id bigint, meter string, timestamp timestamp_ntz, meter_reading double")
    buildings = spark.createDataFrame([(1, 0, "Office", 100, None, None)], "building_id bigint, site_id bigint, primary_use string, square_feet bigint, year_built int, floor_count int")
    w = weather_df(spark, [(0, ts(0), 5.0, 0.0)])
    out = combine_data(readings, buildings, w, site_offsets(w)).collect()
    assert len(out) == 1 and out[0].site_id is None and out[0].air_temperature is None and out[0].timestamp_local is None


def test_problem_tags(spark):
    df = spark.createDataFrame([(1, "steam"), (1, "electricity"), (2, "chilledwater"), (1, None)], "building_id bigint, meter string")
    assert [r.problem_tag for r in tag_problems(df).collect()] == [1, 0, 1, 0]


def test_weekday_and_weekend(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 2),), (dt.date(2016, 1, 4),), (None,)], "d date")
    got = df.select(F.weekday("d").alias("w")).collect()
    assert [r.w for r in got] == [5, 0, None]


def test_precip_and_floor_bins(spark):
    p = spark.createDataFrame([(x,) for x in (-2.0, -1.0, 0.0, 0.5, 1.0, 20.0, 100.0, None)], "x double")
    assert [r[0] for r in p.select(precip_bin("x")).collect()] == [None, "-1 error", "0 mm", None, "1-19 mm", "20-99 mm", "100+ mm", "unknown"]
    f = spark.createDataFrame([(x,) for x in (0, 1, 4, 5, 19, 20, None)], "x int")
    assert [r[0] for r in f.select(floor_count_bin("x")).collect()] == ["none", "01 flr", "02-4 flr", "05-9 flr", "10-20 flr", "20+ flr", "none"]


def test_quantile_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 10)] + [(None,)], "v double")
    edges = learned_edges(df, "v", 4)
    assert edges == [1.0, 3.0, 5.0, 7.0, 9.0]
    got = [r[0] for r in df.select(bin_by_edges(F.col("v"), edges)).collect()]
    assert got == ["0", "0", "0", "1", "1", "2", "2", "3", "3", "none"]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "value double")
    got = [r["count"] for r in equal_width_histogram(df, 2).orderBy("bin").collect()]
    assert got == [1, 2]


def test_box_summary(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "v double")
    r = box_summary(df, "v").first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 7.0), (2.0, None, 7.0), (3.0, 4.0, 7.0), (4.0, 5.0, 7.0)], "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.995871, abs=1e-6)
    assert r[("a", "c")] is None and r[("a", "b")] == r[("b", "a")]


def test_mahalanobis_square(spark):
    import numpy as np

    pts = [(0.0, 0.0), (2.0, 0.0), (0.0, 2.0), (2.0, 2.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    data = np.array(pts)
    scored = mahalanobis_sq(df, ["x", "y"], data.mean(axis=0), np.cov(data.T)).collect()
    assert all(math.isclose(r.mahalanobis_sq, 1.5) for r in scored)


def test_narrow_types_use_strict_bounds(spark):
    df = spark.createDataFrame([(0, 0, -128), (126, 127, 0)], "a bigint, b bigint, c bigint")
    got = {r.column_name: r.narrow_type for r in narrow_type_report(df, "t").collect()}
    assert got == {"a": "TINYINT", "b": "SMALLINT", "c": "SMALLINT"}


HOLIDAYS = {
    2016: "01-01 01-18 02-15 05-30 07-04 09-05 10-10 11-11 11-24 12-25 12-26",
    2017: "01-01 01-02 01-16 02-20 05-29 07-04 09-04 10-09 11-10 11-11 11-23 12-25",
    2018: "01-01 01-15 02-19 05-28 07-04 09-03 10-08 11-11 11-12 11-22 12-25",
    2024: "01-01 01-15 02-19 05-27 07-04 09-02 10-14 11-11 11-28 12-25",
}


@pytest.mark.parametrize("year", sorted(HOLIDAYS))
def test_holiday_rules(spark, year):
    days = spark.range(1).select(
        F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))).alias("d")
    )
    got = sorted(r.d.strftime("%m-%d") for r in days.where(is_holiday("d") == 1).collect())
    assert got == HOLIDAYS[year].split()
