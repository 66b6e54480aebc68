"""A stored table of each building meter's daily energy that deliveries keep up to date.

The store is a folder of three tables. ``readings`` holds what was delivered and ``totals`` the daily totals, both in
folders by month; ``days`` says which version of a day's totals counts. A delivery adds its readings, works out the days that they
touch from all readings of these days, and writes them as a new version. Its rows in ``days`` come last: until then,
readers see the state before, and a delivery that failed on the way leaves nothing that counts. Nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.joins import join_by_building
from meterwise.operators.quality import latest_per_key
from meterwise.session import new_table_path
from meterwise.sources.tables import load_buildings, load_readings
from meterwise.streaming.sources import read_or_empty

READINGS = "building_id long, meter string, timestamp timestamp_ntz, meter_reading double, received_at timestamp_ntz, dt date, version string, month date"
TOTALS = "building_id long, meter string, readings long, total_reading double, last_received_at timestamp_ntz, dt date, version string, month date"
DAYS = "dt date, version string"
#: Means that :func:`daily_means` works out together: the columns that part them besides the date.
SEGMENTS = {"all": [], "meter": ["meter"], "site": ["site_id"], "meter and use": ["meter", "primary_use"]}


def _add(rows: DataFrame, store: str, table: str, version: str) -> None:
    """Write rows as one version, in tasks of equal size that each touch few months."""
    rows = rows.withColumn("month", F.trunc("dt", "MM")).repartitionByRange("dt", "building_id")
    rows.write.partitionBy("month").parquet(f"{store}/{table}/version={version}")


def apply_delivery(delivery: DataFrame, store: str) -> int:
    """Add loaded readings to the store, which may be a new folder, and bring the totals of their days up to date; returns the number of these days.

    Of several readings of a building, meter and time, the latest delivered counts, so a delivery may be repeated or
    come in any order. Readings without a time or a meter are left out. One delivery is applied at a time.
    """
    spark = delivery.sparkSession
    done = read_or_empty(spark, f"{store}/days", DAYS).agg(F.max("version")).first()[0]
    version = f"{int(done[:8]) + 1 if done else 1:08d}-{uuid.uuid4().hex}"
    columns = ["building_id", "meter", "timestamp", "meter_reading", "received_at"]
    rows = delivery.where("timestamp is not null and meter is not null").select(*columns, F.to_date("timestamp").alias("dt"))
    _add(rows, store, "readings", version)
    readings = read_or_empty(spark, f"{store}/readings", READINGS)
    days = [r.dt for r in readings.where(F.col("version") == version).select("dt").distinct().collect()]  # days of the calendar
    if days:
        of_days = F.col("month").isin({d.replace(day=1) for d in days}) & F.col("dt").isin(days)
        changed = latest_per_key(readings.where(of_days).select(*columns, "dt"))
        finite = changed.where(F.abs("meter_reading") < float("inf"))
        sums = [F.count("*").alias("readings"), F.sum("meter_reading").alias("total_reading"), F.max("received_at").alias("last_received_at")]
        _add(finite.groupBy("building_id", "meter", "dt").agg(*sums), store, "totals", version)
        spark.createDataFrame([(d,) for d in days], "dt date").coalesce(1).write.parquet(f"{store}/days/version={version}")
    return len(days)


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals as of the last delivery: a row for each building, meter and day with readings that count."""
    current = read_or_empty(spark, f"{store}/days", DAYS).groupBy("dt").agg(F.max("version").alias("version"))
    totals = read_or_empty(spark, f"{store}/totals", TOTALS).join(F.broadcast(current), ["dt", "version"])  # a row for each day
    return totals.select("building_id", "meter", "dt", "readings", "total_reading", "last_received_at")


def build_store(spark: SparkSession, data_dir: str, deliveries: int = 3) -> str:
    """A new store filled with all training readings, as deliveries of equal spans of their arrival; returns its folder."""
    store = new_table_path(spark, "daily_totals")
    readings = load_readings(spark, data_dir)
    first, last = readings.agg(F.min("received_at"), F.max("received_at")).first()
    if first is not None:
        cuts = [first + (last - first) * i / deliveries for i in range(1, deliveries)]
        part = sum((F.when(F.col("received_at") >= F.lit(c).cast("timestamp_ntz"), 1).otherwise(0) for c in cuts), F.lit(0))
        for i in range(deliveries):
            apply_delivery(readings.where(part == i), store)
    return store


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, total and latest arrival per building, meter and day, kept up to date through several deliveries."""
    return stored_totals(spark, build_store(spark, data_dir))


def daily_means(totals: DataFrame, buildings: DataFrame) -> DataFrame:
    """Daily mean reading over all, by meter, by site and by meter and building use, from stored totals in one pass.

    Returns segment (see ``SEGMENTS``), dt, meter, site_id, primary_use (null where the segment has none), readings and
    mean_reading. Rows that lack a column of their segment are left out of it.
    """
    rows = join_by_building(totals, buildings.select("building_id", "site_id", "primary_use"))
    parts = ["meter", "site_id", "primary_use"]
    sets = [[F.col("dt"), *map(F.col, by)] for by in SEGMENTS.values()]
    sums = rows.groupingSets(sets, "dt", *parts).agg(
        F.sum("readings").alias("readings"), (F.sum("total_reading") / F.sum("readings")).alias("mean_reading"), *(F.grouping(c).alias(f"no_{c}") for c in parts)
    )
    names = [F.when(F.expr(" and ".join(f"no_{c} = {int(c not in by)}" for c in parts)), name) for name, by in SEGMENTS.items()]
    known = " and ".join(f"(no_{c} = 1 or {c} is not null)" for c in parts)
    return sums.where(known).select(F.coalesce(*names).alias("segment"), "dt", *parts, "readings", "mean_reading")


def stored_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means by segment from a store that deliveries keep up to date."""
    return daily_means(stored_totals(spark, build_store(spark, data_dir)), load_buildings(spark, data_dir))
