"""Plan shape: no Python in the hot path, filters pushed into scans, no reading-level shuffle."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from meterwise.catalog import JOBS
from meterwise.plans import combined, profiles

STREAMS = {"stream_upsert_readings", "stream_daily_meter_means", "stream_enrich_readings"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAMS))
def test_no_python_udfs(spark, small_dir, name):
    text = plan_text(JOBS[name](spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_combined_rows_scan_readings_once_without_shuffle(spark, small_dir):
    text = plan_text(combined.combined_training_rows(spark, small_dir))
    assert text.count("meter_readings.parquet") == 1
    assert "BroadcastHashJoin" in text


def test_semi_join_pushes_area_filter_into_scan(spark, small_dir):
    text = plan_text(profiles.semi_join_cohort(spark, small_dir))
    assert "GreaterThan(square_feet,332884)" in text
    assert "LeftSemi" in text


def test_steam_filter_reaches_reading_scan(spark, small_dir):
    text = plan_text(profiles.top_steam_buildings(spark, small_dir))
    assert "PushedFilters: [IsNotNull(meter), EqualTo(meter,2)]" in text
    assert "ReadSchema: struct<building_id:bigint,meter:int,meter_reading:double>" in text


def test_shuffle_joins_give_the_broadcast_result(spark, small_dir):
    from compare import same_rows

    from meterwise.operators.joins import combine_data
    from meterwise.operators.timeseries import site_offsets
    from meterwise.sources.tables import load_buildings, load_readings, load_weather_split

    readings = load_readings(spark, small_dir)
    weather = load_weather_split(spark, small_dir, "train")
    parts = (readings, load_buildings(spark, small_dir), weather, site_offsets(weather))
    broadcast = combine_data(*parts).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = combine_data(*parts, max_broadcast_bytes=0, max_broadcast_rows=0)
        text = plan_text(shuffled)
        rows = shuffled.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    assert "xxhash64" in text
    assert same_rows(broadcast, rows)
