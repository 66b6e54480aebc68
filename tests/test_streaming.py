"""Streams give the batch answer whatever the batch sizes, stops and restarts."""

from __future__ import annotations

import tempfile

from compare import compare, same_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwise.plans.reference_sql import DEDUPE_READINGS_SQL, STREAM_DAILY_METER_MEANS_SQL
from meterwise.sources.tables import read_raw
from meterwise.streaming.daily import closed_days, published_days, stream_daily_meter_means
from meterwise.streaming.enrich import stream_enrich_readings
from meterwise.streaming.upsert import stream_upsert_readings


def _arrivals(spark, data_dir: str, parts: int = 6) -> str:
    """Copy the readings into ``parts`` files cut by arrival time, as a live feed delivers them."""
    staged = tempfile.mkdtemp(prefix="meterwise-stream-")
    raw = read_raw(spark, data_dir, "meter_readings")
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{staged}/part{i}")
    return staged


def _flat(spark, folder: str, into: str) -> str:
    """Lay the staged parts out as meter_readings*.parquet files in one folder."""
    import glob
    import shutil

    for i, f in enumerate(sorted(glob.glob(f"{folder}/part*/*.parquet"))):
        shutil.copy(f, f"{into}/meter_readings_{i:03d}.parquet")
    return into


def test_upsert_matches_dedupe_across_restarts(spark, small_dir):
    source = _flat(spark, _arrivals(spark, small_dir), tempfile.mkdtemp(prefix="meterwise-src-"))
    root = tempfile.mkdtemp(prefix="meterwise-root-")
    stream_upsert_readings(spark, source, root=root, max_files=1)
    again = stream_upsert_readings(spark, source, root=root, max_files=2)
    assert compare(again, small_dir, DEDUPE_READINGS_SQL) == []


def test_daily_means_match_batch(spark, small_dir):
    source = _flat(spark, _arrivals(spark, small_dir), tempfile.mkdtemp(prefix="meterwise-src-"))
    root = tempfile.mkdtemp(prefix="meterwise-root-")
    got = stream_daily_meter_means(spark, source, root=root, max_files=1)
    assert compare(got, small_dir, STREAM_DAILY_METER_MEANS_SQL) == []
    final = published_days(spark, source, root=root)
    assert same_rows(final.collect(), got.select(final.columns).collect())


def test_a_day_is_due_by_any_later_arrival(spark):
    times = [(None, None, "2016-02-01 00:00:00"), ("steam", "2016-01-23", "2016-01-24 00:00:00"), ("steam", "2016-01-24", "2016-01-24 05:00:00"), ("steam", "2016-01-25", "2016-01-26 00:00:00")]
    totals = spark.createDataFrame(times, "meter string, dt string, last_arrival string")
    totals = totals.selectExpr("meter", "date(dt) dt", "1L rows", "1D total", "cast(last_arrival AS timestamp_ntz) last_arrival")
    assert sorted(str(r.dt) for r in closed_days(totals, 7 * 24 * 3600).collect()) == ["2016-01-23", "2016-01-24"]


def test_enrich_appends_each_row_once(spark, small_dir):
    source = _flat(spark, _arrivals(spark, small_dir), tempfile.mkdtemp(prefix="meterwise-src-"))
    root = tempfile.mkdtemp(prefix="meterwise-root-")
    stream_enrich_readings(spark, source, tables_dir=small_dir, root=root, max_files=1)
    out = stream_enrich_readings(spark, source, tables_dir=small_dir, root=root, max_files=3)
    assert out.count() == read_raw(spark, small_dir, "meter_readings").count()
