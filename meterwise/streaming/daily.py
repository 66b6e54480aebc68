"""Streamed daily mean readings per meter type, with a seven-day lateness cut.

A reading counts only when it arrives at most seven days after the hour it
covers; this is decided per row from its own two times, so it never depends
on how rows are batched. The running (count, sum) per meter and day is
Spark's streaming aggregation state, kept in the checkpoint; its size is
days x meters, whatever the data volume. Each micro-batch writes a full
snapshot of the totals (the previous batch's snapshot with this batch's
updated days replacing theirs) as its own partition, reading only that one
previous partition, so a batch costs days x meters rows however long the
stream has run; a replayed batch rewrites identical rows, which reading
ignores. A day is published to the final table once any row, counted or
not, has arrived after that day's last admissible arrival; the days left are
published when the run has read all its input. Should a published day still
change (input out of arrival order, or more input later), a corrected version
is published and readers take the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.config import STREAM_LATENESS_SECONDS
from meterwise.sources.tables import type_readings
from meterwise.streaming.sources import read_or_empty, readings_stream, stream_root

TOTALS = T.StructType(
    [
        T.StructField("meter", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("last_arrival", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
TOTAL_COLUMNS = ("meter", "dt", "rows", "total", "last_arrival")
FINAL = T.StructType(
    [
        T.StructField("meter", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("mean_reading", T.DoubleType()),
        T.StructField("_batch", T.LongType()),
    ]
)


def is_admissible(lateness_seconds: int = STREAM_LATENESS_SECONDS) -> Column:
    """True for loaded readings that count: complete, and at most ``lateness_seconds`` late."""
    limit = F.col("timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds))
    complete = F.col("timestamp").isNotNull() & F.col("meter").isNotNull() & F.col("meter_reading").isNotNull()
    return F.coalesce(complete & (F.col("received_at") <= limit), F.lit(False))


def totals_at(spark: SparkSession, log_path: str, batch_id: int | None = None) -> DataFrame:
    """Totals of every meter and day as of one batch (the latest when ``batch_id`` is None).

    Reads a single partition of the snapshot log; empty before the first batch.
    """
    log = read_or_empty(spark, log_path, TOTALS)
    if batch_id is None:
        latest = log.agg(F.max("batch_id")).first()[0]
        if latest is None:
            return log.select(*TOTAL_COLUMNS).limit(0)
        batch_id = latest
    return log.where(F.col("batch_id") == batch_id).dropDuplicates(["meter", "dt"]).select(*TOTAL_COLUMNS)


def means(totals: DataFrame) -> DataFrame:
    return totals.where("meter is not null").select("meter", "dt", "rows", (F.col("total") / F.col("rows")).alias("mean_reading"))


def closed_days(totals: DataFrame, lateness_seconds: int) -> DataFrame:
    """Days whose last admissible arrival lies before the latest arrival seen."""
    horizon = totals.agg(F.max("last_arrival")).scalar()
    deadline = F.col("dt").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(0), F.lit(0), F.lit(lateness_seconds))
    return totals.where(deadline <= horizon)


def stream_daily_meter_means(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    max_files: int | None = None,
    lateness_seconds: int = STREAM_LATENESS_SECONDS,
) -> DataFrame:
    """Run the stream over the available input and return the daily means of all days.

    Days are also appended to the stream's final table once they are due, and all others at the end of the run.
    """
    base = stream_root(spark, "daily_meter_means", source_dir, root)
    log_path, final_path = f"{base}/totals", f"{base}/final"
    rows = type_readings(readings_stream(spark, source_dir, max_files=max_files))
    counts = is_admissible(lateness_seconds)
    # rows that do not count share a group without a meter, which only keeps their latest arrival
    running = rows.groupBy(F.when(counts, F.col("meter")).alias("meter"), F.when(counts, F.to_date("timestamp")).alias("dt")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("meter_reading").alias("total"),
        F.max("received_at").alias("last_arrival"),
    )

    def release(totals: DataFrame, batch_id: int) -> None:
        published = latest_published(read_or_empty(spark, final_path, FINAL))
        fresh = means(totals).join(published, ["meter", "dt", "rows", "mean_reading"], "left_anti")
        fresh.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(final_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(*TOTAL_COLUMNS)
        previous = totals_at(spark, log_path, batch_id - 1)
        same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("meter", "dt")]
        kept = previous.alias("old").join(updated.alias("new"), same, "left_anti")
        snapshot = kept.unionByName(updated).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        snapshot.write.mode("append").partitionBy("batch_id").parquet(log_path)
        release(closed_days(totals_at(spark, log_path, batch_id), lateness_seconds), batch_id)

    query = (
        running.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = read_or_empty(spark, log_path, TOTALS).agg(F.max("batch_id")).first()[0]
    totals = totals_at(spark, log_path, latest)
    if latest is not None:
        release(totals, latest)
    return means(totals)


def latest_published(final: DataFrame) -> DataFrame:
    """The latest published version of each day."""
    best = final.groupBy("meter", "dt").agg(F.max_by(F.struct("rows", "mean_reading"), "_batch").alias("v"))
    return best.select("meter", "dt", "v.rows", "v.mean_reading")


def published_days(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Days published as final by the stream over ``source_dir``, latest version each."""
    base = stream_root(spark, "daily_meter_means", source_dir, root)
    return latest_published(read_or_empty(spark, f"{base}/final", FINAL))
