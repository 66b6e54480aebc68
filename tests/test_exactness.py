"""Results that must not hang on input splits, summation order, file layout or rounding."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.functions.time import parse_timestamp
from meterwise.operators import joins
from meterwise.operators.quantiles import quantile_edges
from meterwise.operators.timeseries import site_offsets
from meterwise.plans.loading import sample_readings
from meterwise.sources.tables import read_csv_typed, read_raw
from meterwise.streaming.daily import stream_daily_meter_means
from meterwise.streaming.enrich import stream_enrich_readings
from meterwise.streaming.upsert import stream_upsert_readings


def test_a_time_with_a_trailing_newline_is_junk(spark):
    rows = spark.createDataFrame([("2016-01-01 00:00:00\n",), ("2016-01-01 00:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [True, False]


def test_tied_peak_hours_do_not_hang_on_summation_order(spark):
    readings = {12: (0.3, 0.2, 0.1), 13: (0.1, 0.2, 0.3)}
    rows = [(1, dt.datetime(2016, 1, d + 1, h), t) for h, ts in readings.items() for d, t in enumerate(ts)]
    weather = spark.createDataFrame(rows, "site_id long, timestamp timestamp_ntz, air_temperature double").coalesce(1)
    assert [r.hour_max_temp for r in site_offsets(weather).collect()] == [12]
    assert sorted(r.hour_max_temp for r in site_offsets(weather, ties="all").collect()) == [12, 13]


def test_sample_is_the_same_for_any_input_split(spark, small_dir):
    first = sorted(map(str, sample_readings(spark, small_dir, n=200).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert sorted(map(str, sample_readings(spark, small_dir, n=200).collect())) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(first) == 200


def test_ten_bin_edges_fall_on_whole_positions(spark):
    rows = spark.createDataFrame([(float(i),) for i in range(91)], "x double")
    assert [r.edge for r in quantile_edges(rows, "x", 10).orderBy("edge").collect()] == [9.0 * j for j in range(11)]


def test_large_csv_integers_stay_exact(spark):
    folder = tempfile.mkdtemp(prefix="meterwise-csv-")
    spark.createDataFrame([("9007199254740993",), ("2008.0",), ("2008.5",)], "id string").write.csv(folder, header=True, mode="append")
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert sorted(str(r.id) for r in read_csv_typed(spark, folder, schema).collect()) == ["2008", "9007199254740993", "None"]


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir, monkeypatch):
    source, root = tempfile.mkdtemp(prefix="meterwise-src-"), tempfile.mkdtemp(prefix="meterwise-root-")
    read_raw(spark, small_dir, "meter_readings").repartition(4).write.parquet(f"{source}/meter_readings.parquet")
    n = read_raw(spark, small_dir, "meter_readings").count()
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    assert stream_enrich_readings(spark, source, tables_dir=small_dir, root=root).count() == n
    whole = stream_upsert_readings(spark, small_dir, root=root)
    assert stream_upsert_readings(spark, source, root=root).exceptAll(whole).count() == 0 < whole.count()
    means = stream_daily_meter_means(spark, source, root=root)
    assert means.agg(F.sum("rows")).first()[0] > 0
