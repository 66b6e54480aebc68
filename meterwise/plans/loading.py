"""Jobs that load, validate, deduplicate and profile the raw tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.features import is_holiday
from meterwise.functions.time import is_on_hour
from meterwise.operators.quality import (
    check_readings,
    latest_per_key,
    narrow_type_report,
)
from meterwise.operators.timeseries import hourly_runs
from meterwise.schemas import RAW_SCHEMAS
from meterwise.sources.sinks import checkpointed, write_table
from meterwise.sources.tables import (
    load_buildings as typed_buildings,
)
from meterwise.sources.tables import (
    load_readings as typed_readings,
)
from meterwise.sources.tables import (
    load_requests as typed_requests,
)
from meterwise.sources.tables import (
    load_weather as typed_weather,
)
from meterwise.sources.tables import read_raw

READING_KEY = ("building_id", "meter", "timestamp")


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed training readings, one row per stored row."""
    return write_table(typed_readings(spark, data_dir), "loaded_readings")


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed forecast requests."""
    return write_table(typed_requests(spark, data_dir), "loaded_requests")


def load_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed building metadata."""
    return write_table(typed_buildings(spark, data_dir), "loaded_buildings")


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return training and test weather in one table labelled by dataset."""
    return write_table(typed_weather(spark, data_dir), "loaded_weather", partition_by=["dataset"])


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw readings that fail a check, each with its first failing reason.

    All rows are written once, to a table partitioned by whether they passed;
    the partition of failing rows is the quarantine, which is returned.
    """
    raw = read_raw(spark, data_dir, "meter_readings")
    checked = check_readings(raw, read_raw(spark, data_dir, "buildings"))
    checked = write_table(checked.withColumn("passed", F.col("reason").isNull()), "checked_readings", partition_by=["passed"])
    return checked.where(~F.col("passed")).drop("passed")


def deduplicated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery per building, meter and time, as a lazy plan."""
    loaded = typed_readings(spark, data_dir).where(F.col("timestamp").isNotNull() & F.col("meter").isNotNull())
    return latest_per_key(loaded, READING_KEY, ("received_at", "meter_reading"))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one reading per building, meter and time: the latest delivery."""
    return write_table(deduplicated_readings(spark, data_dir), "deduplicated_readings")


def zero_reading_runs(spark: SparkSession, data_dir: str, min_hours: int = 2) -> DataFrame:
    """Per building meter, runs of at least ``min_hours`` consecutive hours reading exactly 0.

    Readings are first reduced to the latest delivery per building, meter and
    whole hour; a missing hour ends a run. Long zero runs are the usual sign
    of a meter that stopped reporting rather than a building using nothing.
    """
    hourly = deduplicated_readings(spark, data_dir).where(is_on_hour("timestamp"))
    zeros = hourly.where(F.col("meter_reading") == 0)
    return hourly_runs(zeros, ["building_id", "meter"], min_hours=min_hours)


def narrow_types_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and narrowest holding type of every numeric column of the five raw tables."""
    reports = [narrow_type_report(read_raw(spark, data_dir, t), t) for t in RAW_SCHEMAS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct building uses, exactly as written, as 0-based sorted levels with counts.

    The counted uses are cut into ranges, ranked within each, and a range's
    levels go on where the one before ends; sorting is by code point.
    """
    uses = (
        typed_buildings(spark, data_dir)
        .where(F.col("primary_use").isNotNull())
        .groupBy("primary_use")
        .agg(F.count(F.lit(1)).alias("buildings"))
    )
    uses = checkpointed(uses.repartitionByRange("primary_use").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    starts = uses.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("primary_use"))
    level = (F.col("start") + place - 1).cast("int")
    return uses.join(F.broadcast(starts), "part").select("primary_use", level.alias("level"), "buildings")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` loaded readings by building, meter, time, arrival and value, nulls first."""
    order = ["building_id", "meter", "timestamp", "received_at", "meter_reading"]
    return typed_readings(spark, data_dir).orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def sample_readings(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of ``n`` raw readings without replacement.

    Every row's key is a seeded hash of its values, and the sample is the ``n``
    rows with the smallest keys, so neither files nor partitions change it.
    Exact repeats share a key and are drawn together. Only rows whose key falls
    under a threshold set ten standard deviations above the expected need take
    part in the final top-n, so each task sends a handful of rows to the merge
    instead of ``n``; should fewer than ``n`` pass (practically never, unless
    most rows are repeats), the plain top-n over all rows is used. The result is
    the same either way.
    """
    raw = read_raw(spark, data_dir, "meter_readings")
    keyed = raw.withColumn("_key", F.xxhash64(F.lit(seed), F.to_json(F.struct(*raw.columns))))
    total = raw.count()
    if total <= n:
        return raw
    fraction = min(1.0, (n + 10 * math.sqrt(n) + 100) / total)
    limit = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    picked = checkpointed(keyed.where(F.col("_key") < limit).orderBy("_key").limit(n))
    if picked.count() < n:
        picked = keyed.orderBy("_key").limit(n)
    return picked.drop("_key")


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date of the readings' and requests' years with its holiday flag and weekday."""
    years = (
        typed_readings(spark, data_dir)
        .select(F.year("timestamp").alias("y"))
        .unionByName(typed_requests(spark, data_dir).select(F.year("timestamp").alias("y")))
        .agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    )
    days = years.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(F.make_date("lo", F.lit(1), F.lit(1)), F.make_date("hi", F.lit(12), F.lit(31)))
        ).alias("dt")
    )
    return days.select("dt", is_holiday("dt").alias("is_holiday"), F.weekday("dt").cast("int").alias("dayofweek"))
