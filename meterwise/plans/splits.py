"""Time-based train/holdout split of the clean combined training rows.

The cutoff is an order statistic of all non-null timestamps: the value at
0-based position p = round(0.8 * n), capped at n - 1. It is found by the
distributed rank lookup of :mod:`meterwise.operators.quantiles`, never by
sorting the whole table in one task. The joins keep every reading once, so
the cutoff comes from a scan of the readings' times alone, and each split is
joined and written once, from its own readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.quality import tag_problems
from meterwise.operators.quantiles import order_statistic
from meterwise.plans.combined import combined_training_rows
from meterwise.sources.sinks import write_table
from meterwise.sources.tables import load_readings


def split_cutoff(rows: DataFrame, fraction: float = 0.8, ts: str = "timestamp") -> Column:
    """Scalar cutoff timestamp at position round(fraction * n), capped at n - 1."""
    n = rows.where(F.col(ts).isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    rank = n.where(F.col("n") > 0).select(
        F.least(F.bround(F.col("n") * F.lit(fraction), 0).cast("bigint"), F.col("n") - 1).alias("_rank")
    )
    return order_statistic(rows, ts, rank).agg(F.max(ts)).scalar()


def time_split(rows: DataFrame, fraction: float = 0.8, ts: str = "timestamp", flag: str = "problem_tag"):
    """(train, holdout, cutoff): clean rows before the cutoff, clean rows from it on."""
    cutoff = split_cutoff(rows, fraction, ts)
    clean = rows.where(F.col(flag) == 0).drop(flag)
    train = clean.where(F.col(ts) < cutoff)
    holdout = clean.where(F.col(ts) >= cutoff)
    return train, holdout, cutoff


def split_stored(spark: SparkSession, path: str, fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(train, holdout) of a combined table stored by month (see ``write_by_month``), as :func:`time_split` parts them.

    The cutoff takes a scan of the stored times. Each part then reads only the months on its side of it.
    """
    rows = tag_problems(spark.read.parquet(path))
    train, holdout, cutoff = time_split(rows, fraction)
    month = F.trunc(cutoff, "MM")
    return train.where(F.col("utc_month") <= month).drop("utc_month"), holdout.where(F.col("utc_month") >= month).drop("utc_month")


def split_readings(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> tuple[DataFrame, DataFrame, Column]:
    """(train, holdout, cutoff) of the clean loaded readings, not yet joined."""
    return time_split(tag_problems(load_readings(spark, data_dir).drop("received_at")), fraction)


def train_rows(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """The clean combined rows before the time cutoff."""
    return combined_training_rows(spark, data_dir, readings=split_readings(spark, data_dir, fraction)[0])


def holdout_rows(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """The clean combined rows from the time cutoff on."""
    return combined_training_rows(spark, data_dir, readings=split_readings(spark, data_dir, fraction)[1])


def time_split_train(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Write and return the clean combined rows before the time cutoff."""
    return write_table(train_rows(spark, data_dir, fraction), "split_train")


def time_split_holdout(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Write and return the clean combined rows from the time cutoff on."""
    return write_table(holdout_rows(spark, data_dir, fraction), "split_holdout")


def split_summary(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Row count, first and last timestamp of each split, and the shared cutoff."""
    train, holdout, cutoff = split_readings(spark, data_dir, fraction)
    both = train.select(F.lit("train").alias("split"), "timestamp").unionByName(
        holdout.select(F.lit("holdout").alias("split"), "timestamp")
    )
    stats = both.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")
    )
    names = spark.createDataFrame([("train",), ("holdout",)], "split string")
    out = names.join(stats, "split", "left")
    return out.select(
        "split",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "first_timestamp",
        "last_timestamp",
        cutoff.alias("cutoff"),
    )
