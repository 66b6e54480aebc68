"""Reading and typing the raw tables.

Raw tables are read with declared schemas (bound by column name), then typed:
times parsed strictly, meter codes decoded, NaN made null. Every loader is a
single projection, so Catalyst prunes columns and pushes filters into the
Parquet scan of whatever query uses it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.config import WEATHER_MEASURES
from meterwise.functions.codes import decode_meter, meter_codes, nan_to_null
from meterwise.functions.time import parse_timestamp
from meterwise.schemas import RAW_SCHEMAS
from meterwise.sources.sinks import checkpointed


def table_path(data_dir: str, table: str) -> str:
    """Location of one table in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw table as stored, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(data_dir, table))


def type_readings(raw: DataFrame) -> DataFrame:
    """Loaded readings: decoded meter, parsed time, NaN readings made null."""
    return raw.select(
        F.col("building_id").cast("bigint").alias("building_id"),
        decode_meter("meter").alias("meter"),
        parse_timestamp("timestamp").alias("timestamp"),
        nan_to_null("meter_reading").alias("meter_reading"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def type_requests(raw: DataFrame) -> DataFrame:
    """Loaded forecast requests: decoded meter and parsed time; no row dropped."""
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("building_id").cast("bigint").alias("building_id"),
        decode_meter("meter").alias("meter"),
        parse_timestamp("timestamp").alias("timestamp"),
    )


def type_buildings(raw: DataFrame) -> DataFrame:
    """Building metadata exactly as stored, with the declared types."""
    return raw.select(
        F.col("building_id").cast("bigint").alias("building_id"),
        F.col("site_id").cast("bigint").alias("site_id"),
        F.col("primary_use").cast("string").alias("primary_use"),
        F.col("square_feet").cast("bigint").alias("square_feet"),
        F.col("year_built").cast("int").alias("year_built"),
        F.col("floor_count").cast("int").alias("floor_count"),
    )


def type_weather(raw: DataFrame, dataset: str | None = None) -> DataFrame:
    """Loaded weather: parsed time and NaN made null, optionally labelled by dataset."""
    cols = [
        F.col("site_id").cast("bigint").alias("site_id"),
        parse_timestamp("timestamp").alias("timestamp"),
    ] + [nan_to_null(m).alias(m) for m in WEATHER_MEASURES]
    if dataset is not None:
        cols = [F.lit(dataset).alias("dataset")] + cols
    return raw.select(*cols)


def load_readings(spark: SparkSession, data_dir: str, meters: Sequence[str] | None = None) -> DataFrame:
    """Loaded readings; with ``meters``, only those meter types.

    The meter filter is applied to the stored code before decoding, so it
    reaches the Parquet scan as a pushed filter (and prunes partitions of a
    table partitioned by meter).
    """
    raw = read_raw(spark, data_dir, "meter_readings")
    if meters is not None:
        raw = raw.where(F.col("meter").isin(meter_codes(meters)))
    return type_readings(raw)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_requests(read_raw(spark, data_dir, "meter_requests"))


def load_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_buildings(read_raw(spark, data_dir, "buildings"))


def load_weather_split(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Weather of one dataset, 'train' or 'test', without the label column."""
    if dataset not in ("train", "test"):
        raise ValueError(f"dataset must be 'train' or 'test', not {dataset!r}")
    return type_weather(read_raw(spark, data_dir, f"weather_{dataset}"))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test weather in one table labelled by ``dataset``."""
    train = type_weather(read_raw(spark, data_dir, "weather_train"), "train")
    test = type_weather(read_raw(spark, data_dir, "weather_test"), "test")
    return train.unionByName(test)


def load_split(spark: SparkSession, data_dir: str, dataset: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Readings (or requests), buildings and weather of one dataset."""
    targets = load_readings(spark, data_dir) if dataset == "train" else load_requests(spark, data_dir)
    return targets, load_buildings(spark, data_dir), load_weather_split(spark, data_dir, dataset)


def csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of CSV files, headers included, as text columns ``_c0``, ``_c1``, ...

    Spark reads a file with ``multiLine`` in one task, so only files that need it are read this way: those in which a
    quoted field goes on in the next line, which leaves an odd number of quotes in a line. All others are split.
    """

    def read(joined: bool, **options: str) -> DataFrame:
        return spark.read.options(quote='"', escape='"', multiLine=joined).csv(path, **options)

    columns = ", ".join(f"_c{i} string" for i in range(len(read(True).columns)))
    file = F.col("_metadata.file_path")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    joined = [r[0] for r in spark.read.text(path).where(quotes % 2 == 1).select(file).distinct().collect()]  # file names only
    rows = read(False, schema=columns).where(~file.isin(joined)).select("*", file.alias("_file"))
    return rows.union(read(True, schema=columns).where(file.isin(joined)).select("*", file.alias("_file"))) if joined else rows


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with headers and bind their columns to ``schema`` by name.

    ``path`` is a file or a folder of files, which hold the same columns, each in an order of its own. Quoted fields
    may hold commas, doubled quotes and line breaks. An empty field is null, and so is a value that doesn't convert.
    Integers are read exactly, and text such as ``2008.0`` as 2008; ``NaN`` in a floating column becomes null.
    A column that the files lack is null; a file without a header raises an error.
    """
    raw = csv_rows(spark, path)
    if raw.columns == ["_file"]:
        return spark.createDataFrame([], schema)
    rows = raw.select(F.array(*raw.columns[:-1]).alias("_cells"), "_file")
    # a row of values can hold column names in its text columns only, so a header is a row with more of them
    texts = sum(isinstance(f.dataType, T.StringType) for f in schema.fields)
    names = F.array(*[F.lit(f.name) for f in schema.fields])
    is_header = F.size(F.array_intersect("_cells", names)) >= min(texts + 1, len(schema.fields))
    headers = checkpointed(rows.where(is_header).groupBy("_file").agg(F.first("_cells").alias("_header")))
    bound = rows.where(~is_header).join(F.broadcast(headers), "_file", "left")  # one row per file
    header = F.coalesce("_header", F.raise_error(F.concat(F.lit("no header in "), "_file")).cast("array<string>"))
    cells = bound.select("_cells", header.alias("_header"))
    cols = []
    for field in schema.fields:
        c = F.nullif(F.get("_cells", F.array_position("_header", field.name).cast("int") - 1), F.lit(""))
        dt = field.dataType
        if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            d = c.try_cast("double")
            val = F.coalesce(c.try_cast(dt), F.when(d == F.floor(d), d).try_cast(dt))
        elif isinstance(dt, (T.FloatType, T.DoubleType)):
            val = nan_to_null(c.try_cast(dt))
        else:
            val = c.try_cast(dt)
        cols.append(val.alias(field.name))
    return cells.select(*cols)


def read_csv_table(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """A raw table from its folder of CSV files, ``csv_dir/table``."""
    return read_csv_typed(spark, f"{csv_dir.rstrip('/')}/{table}", RAW_SCHEMAS[table])


def import_csv(spark: SparkSession, csv_dir: str, data_dir: str, tables: Sequence[str] = tuple(RAW_SCHEMAS)) -> None:
    """Write raw tables delivered as folders of CSV files as the Parquet tables that every job reads."""
    for table in tables:
        read_csv_table(spark, csv_dir, table).write.mode("errorifexists").parquet(table_path(data_dir, table))
