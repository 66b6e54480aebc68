"""Streamed enrichment of readings into the combined table.

Each arriving reading is joined, as in the batch job, to its building, to
the gap-filled site weather with lags and to its site's clock offset. The
weather grid and the offsets depend only on the fixed training weather, so
they are computed once per run and written as a table; every micro-batch
then runs a stream-static join against that table instead of rebuilding
the grid. The Parquet file sink commits each batch exactly once through its
metadata log, so stops and restarts neither lose nor duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators.joins import combine_data, weather_features_grid
from meterwise.operators.timeseries import site_offsets
from meterwise.sources.sinks import write_table
from meterwise.sources.tables import load_buildings, load_weather_split, type_readings
from meterwise.streaming.sources import read_or_empty, readings_stream, stream_root


def stream_enrich_readings(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str | None = None,
    root: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Append enriched streamed readings to the combined table and return that table.

    ``tables_dir`` holds the fixed buildings and training-weather tables; it
    defaults to ``source_dir``.
    """
    tables_dir = tables_dir or source_dir
    base = stream_root(spark, "enrich_readings", source_dir, root)
    weather = load_weather_split(spark, tables_dir, "train")
    grid = write_table(weather_features_grid(weather), "stream_weather_grid")
    offsets = write_table(site_offsets(weather), "stream_site_offsets")
    readings = type_readings(readings_stream(spark, source_dir, max_files=max_files))
    enriched = combine_data(readings, load_buildings(spark, tables_dir), None, offsets, grid=grid)
    sink = f"{base}/combined"
    query = (
        enriched.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_or_empty(spark, sink, enriched.schema)
