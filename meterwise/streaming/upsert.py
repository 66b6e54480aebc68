"""Streaming upsert of readings into a table keyed by building, meter and time.

The target is a merge-on-read table: every micro-batch reduces its rows to
the best row per key and appends those row versions to the table's version
log; reading the table keeps, per key, the version with the latest
``received_at`` (ties to the greater reading, null lowest). Choosing the
greatest version is associative, commutative and idempotent, so the table
is the same whatever the batch sizes, the order of batches, or a batch
replayed after a stop. Progress lives in the stream's checkpoint.
:func:`compact` rewrites the resolved rows as a plain snapshot table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.operators.quality import latest_per_key
from meterwise.sources.sinks import write_table
from meterwise.sources.tables import type_readings
from meterwise.streaming.sources import read_or_empty, readings_stream, stream_root

KEY = ("building_id", "meter", "timestamp")
ORDER = ("received_at", "meter_reading")


def upsert_batches(
    stream: DataFrame,
    log_path: str,
    checkpoint: str,
    keys: Sequence[str] = KEY,
    order: Sequence[str] = ORDER,
    available_now: bool = True,
):
    """Start a stream that merges each micro-batch into the version log at ``log_path``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = latest_per_key(batch, keys, order)
        best.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log_path)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_upserted(
    spark: SparkSession, log_path: str, schema: T.StructType, keys: Sequence[str] = KEY, order: Sequence[str] = ORDER
) -> DataFrame:
    """The keyed table: the best version of every key in the log."""
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    versions = read_or_empty(spark, log_path, full).drop("_batch")
    return latest_per_key(versions, keys, order)


def compact(spark: SparkSession, log_path: str, schema: T.StructType, name: str = "upserted_readings") -> DataFrame:
    """Write the resolved keyed table as a snapshot and return it."""
    return write_table(read_upserted(spark, log_path, schema), name)


def stream_upsert_readings(
    spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Upsert streamed readings by building, meter and time; returns the keyed table.

    Runs the stream until the available input is consumed, then returns the
    resolved table. Running it again on the same source resumes from the
    checkpoint and changes nothing unless new files arrived.
    """
    base = stream_root(spark, "upsert_readings", source_dir, root)
    loaded = type_readings(readings_stream(spark, source_dir, max_files=max_files))
    loaded = loaded.where(F.col("timestamp").isNotNull() & F.col("meter").isNotNull())
    query = upsert_batches(loaded, f"{base}/versions", f"{base}/checkpoint")
    query.awaitTermination()
    return read_upserted(spark, f"{base}/versions", loaded.schema)
