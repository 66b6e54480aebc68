"""How holidays change energy use, by any calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.features import is_holiday
from meterwise.operators.joins import broadcast_if_small
from meterwise.plans.combined import clean_training_rows
from meterwise.sources.sinks import checkpointed

#: Days before and after a holiday that show its ordinary level: the same weekday of the four weeks on either side.
NEARBY = [-28, -21, -14, -7, 7, 14, 21, 28]


def holiday_effect(spark: SparkSession, data_dir: str, calendar: DataFrame | None = None) -> DataFrame:
    """Mean clean reading on each holiday and meter type beside the ordinary level of the same building meters.

    ``calendar`` has the columns dt and name and may repeat a date; without one, the built-in public holidays count.
    The ordinary level of a building meter is its mean over the days of ``NEARBY`` that are no holidays; readings
    without one are left out. Days are local. Readings are summed by building meter and day first.
    """
    rows = clean_training_rows(spark, data_dir, with_weather=False)
    rows = rows.where(F.col("meter").isNotNull() & F.col("timestamp_local").isNotNull() & (F.abs("meter_reading") < float("inf")))
    days = rows.groupBy("building_id", "meter", F.to_date("timestamp_local").alias("dt"))
    days = days.agg(F.count("*").alias("n"), F.sum("meter_reading").alias("total"))
    if calendar is None:
        days = days.withColumn("name", F.when(is_holiday("dt") == 1, "public holiday"))
    else:
        dates = calendar.groupBy(F.to_date("dt").alias("dt")).agg(F.coalesce(F.min("name"), F.lit("")).alias("name"))
        days = days.join(broadcast_if_small(dates), "dt", "left")
    days = checkpointed(days)
    ordinary = days.where("name is null").select("building_id", "meter", F.col("dt").alias("near"), F.col("n").alias("m"), F.col("total").alias("sum"))
    nearby = days.where("name is not null").withColumn("shift", F.explode(F.array(*map(F.lit, NEARBY))))
    nearby = nearby.withColumn("near", F.date_add("dt", F.col("shift"))).join(ordinary, ["building_id", "meter", "near"])
    levels = nearby.groupBy("building_id", "meter", "dt", "name", "n", "total").agg((F.sum("sum") / F.sum("m")).alias("level"))
    found = levels.groupBy("dt", "name", "meter").agg(
        F.sum("n").alias("readings"),
        (F.sum("total") / F.sum("n")).alias("mean_reading"),
        (F.sum(F.col("level") * F.col("n")) / F.sum("n")).alias("ordinary_mean_reading"),
    )
    return found.withColumn("effect", F.try_divide("mean_reading", "ordinary_mean_reading"))
