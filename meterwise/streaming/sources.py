"""Streaming sources and the folder layout of long-running streams.

A stream's checkpoint and its output tables must outlive any one run, so
each stream gets a stable folder under the shared checkpoint folder, keyed
by the stream's name and its source path. Restarting the same stream on the
same source resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterwise.schemas import RAW_READINGS
from meterwise.session import configured_dir, shared_dir


def stream_root(spark: SparkSession, name: str, source: str, root: str | None = None) -> str:
    """Stable folder of one stream: the same name and source always map to the same folder.

    It lies under the configured checkpoint folder itself, as Spark gives each session a new folder below that.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    base = (root or configured_dir(spark) or shared_dir(spark)).rstrip("/")
    return f"{base}/streams/{name}/{digest}"


def readings_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "meter_readings*.parquet", max_files: int | None = None
) -> DataFrame:
    """Raw readings arriving in ``source_dir``, as Parquet files or as folders of them, read as a stream.

    The declared schema binds columns by name. ``max_files`` caps the files
    taken per micro-batch; results never depend on it.
    """
    reader = spark.readStream.schema(RAW_READINGS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
