"""Keyed hourly time series: complete grids, forward fill, lags, clock offsets.

Plan shape. Every per-key operator here runs as one window partitioned by
the key (a site) and ordered by time. A site's series is bounded by the
time span, not by the data size (an hourly year is 8,784 rows), so adding
sites adds tasks, never task size. The grid is generated per key with
``explode(sequence(...))`` from two scalar bounds, so no cross join is
planned, and grid and observations are both hash-partitioned by the key
once, which the join and every later window reuse without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.config import DEFAULT_MAX_LAG, PEAK_LOCAL_HOUR, WEATHER_MEASURES
from meterwise.functions.time import epoch_micros, hour_sequence, is_on_hour, shift_hours


def grid_bounds(df: DataFrame, ts: str = "timestamp") -> Column:
    """Scalar struct (start, end): 00:00 of the first date and 23:00 of the last date."""
    bounds = df.agg(F.min(F.to_date(ts)).alias("lo"), F.max(F.to_date(ts)).alias("hi")).select(
        F.struct(
            F.col("lo").cast("timestamp_ntz").alias("start"),
            shift_hours(F.col("hi").cast("timestamp_ntz"), F.lit(23)).alias("end"),
        )
    )
    return bounds.scalar()


def hourly_grid(df: DataFrame, key: str = "site_id", ts: str = "timestamp") -> DataFrame:
    """Every non-null key of ``df`` times every hour of the global date range.

    The range runs from 00:00 of the earliest to 23:00 of the latest date of
    ``ts`` over all keys together. The result is hash-partitioned by ``key``.
    """
    if key not in df.columns or ts not in df.columns:
        raise ValueError(f"input must have columns {key!r} and {ts!r}")
    bounds = grid_bounds(df, ts)
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.select(
        key, F.explode(hour_sequence(bounds.getField("start"), bounds.getField("end"))).alias(ts)
    ).repartition(key)


def on_hour_rows(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Rows whose time is a whole hour; null and between-hour times are dropped."""
    return df.where(F.col(ts).isNotNull() & is_on_hour(ts))


def match_grid(
    df: DataFrame, key: str = "site_id", ts: str = "timestamp", flag: str = "filled_in"
) -> DataFrame:
    """Left-join the complete grid to the on-hour rows of ``df``.

    Repeated (key, hour) rows each keep their own output row with ``flag`` 1;
    grid cells without a row get one row of nulls with a null ``flag``.
    """
    grid = hourly_grid(df, key, ts)
    rows = on_hour_rows(df, ts).withColumn(flag, F.lit(1)).repartition(key)
    return grid.join(rows, [key, ts], "left")


def merge_hours(
    df: DataFrame,
    measures: Sequence[str] = WEATHER_MEASURES,
    key: str = "site_id",
    ts: str = "timestamp",
    flag: str = "filled_in",
) -> DataFrame:
    """One row per key and whole hour: each measure the mean of its non-null values."""
    return (
        on_hour_rows(df, ts)
        .repartition(key)
        .groupBy(key, ts)
        .agg(*[F.avg(m).alias(m) for m in measures], F.lit(1).alias(flag))
    )


def merged_grid(
    df: DataFrame,
    measures: Sequence[str] = WEATHER_MEASURES,
    key: str = "site_id",
    ts: str = "timestamp",
    flag: str = "filled_in",
) -> DataFrame:
    """The complete grid with repeats merged: one row per key and grid hour, unfilled."""
    grid = hourly_grid(df, key, ts)
    merged = merge_hours(df, measures, key, ts, flag)
    return grid.join(merged, [key, ts], "left").select(key, ts, *measures, flag)


def _series_window(key: str, ts: str) -> Window:
    return Window.partitionBy(key).orderBy(ts)


def forward_fill(df: DataFrame, cols: Sequence[str], key: str = "site_id", ts: str = "timestamp") -> DataFrame:
    """Per key and column, a null takes the latest earlier non-null value, without limit."""
    w = _series_window(key, ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.last(c, ignorenulls=True).over(w) for c in cols}
    return df.withColumns(filled)


def fill_weather(
    weather: DataFrame,
    measures: Sequence[str] = WEATHER_MEASURES,
    key: str = "site_id",
    ts: str = "timestamp",
    zero_fill: Sequence[str] = ("precip_depth_1_hr",),
) -> DataFrame:
    """Gap-filled hourly weather: one row per site and grid hour.

    Repeats of a site and hour are merged into means, values are carried
    forward per site, and what is still null at a site's start takes the
    cross-site mean of the merged values at the first grid hour. Where that
    mean does not exist either, ``zero_fill`` measures become 0 and others stay
    null.
    """
    bounds = grid_bounds(weather, ts)
    merged = merge_hours(weather, measures, key, ts)
    seed = (
        merged.where(F.col(ts) == bounds.getField("start"))
        .agg(F.struct(*[F.avg(m).alias(m) for m in measures]))
        .scalar()
    )
    grid = hourly_grid(weather, key, ts)
    joined = grid.join(merged, [key, ts], "left").select(key, ts, *measures)
    filled = forward_fill(joined, measures, key, ts)
    out = []
    for m in measures:
        fallbacks = [F.col(m), seed.getField(m)] + ([F.lit(0.0)] if m in zero_fill else [])
        out.append(F.coalesce(*fallbacks).alias(m))
    return filled.select(key, ts, *out)


def add_lags(
    df: DataFrame,
    lag_vars: Sequence[str],
    max_lag: int = DEFAULT_MAX_LAG,
    key: str = "site_id",
    ts: str = "timestamp",
) -> DataFrame:
    """Add ``{var}_lag_{k}`` for k = 1..max_lag, ordered by k and then variable.

    A lag is the value at the same key exactly k hours earlier, null when
    there is no row then or its value is null. Each lag is a one-row range
    frame ``[t - k h, t - k h]`` over the time in seconds, so a series with
    gaps still lags by time, not by position, and all lags share one sort.
    """
    if max_lag < 1:
        raise ValueError("max_lag must be at least 1")
    missing = [v for v in lag_vars if v not in df.columns]
    if missing:
        raise ValueError(f"lag variables not in the input: {missing}")
    seconds = "_epoch_seconds"
    base = df.withColumn(seconds, (epoch_micros(ts) / 1_000_000).cast("long"))
    order = Window.partitionBy(key).orderBy(seconds)
    lags = []
    for k in range(1, max_lag + 1):
        frame = order.rangeBetween(-3600 * k, -3600 * k)
        for v in lag_vars:
            lags.append(F.first(v).over(frame).alias(f"{v}_lag_{k}"))
    return base.select(*df.columns, *lags)


def site_offsets(
    weather: DataFrame,
    key: str = "site_id",
    ts: str = "timestamp",
    temperature: str = "air_temperature",
    peak_hour: int = PEAK_LOCAL_HOUR,
    ties: str = "first",
) -> DataFrame:
    """Each site's clock offset from the UTC hour of its highest mean temperature.

    ``hour_offset = hour_max_temp - peak_hour``, not wrapped. With
    ``ties='first'`` the earliest tied hour wins; with ``ties='all'`` every
    tied hour is a row. Means are exact decimals, so ties never hang on the order of summation. Sites without any temperature give no row. The
    work is one partial aggregate to (site, hour) and a window over at most
    24 rows per site.
    """
    if ties not in ("first", "all"):
        raise ValueError("ties must be 'first' or 'all'")
    hourly = (
        weather.where(F.col(ts).isNotNull())
        .groupBy(key, F.hour(ts).alias("hour_max_temp"))
        .agg(F.avg(F.col(temperature).try_cast("decimal(24,10)")).alias("_mean"))
        .where(F.col("_mean").isNotNull())
    )
    w = Window.partitionBy(key)
    if ties == "first":
        ranked = hourly.withColumn(
            "_rank", F.row_number().over(w.orderBy(F.desc("_mean"), F.asc("hour_max_temp")))
        ).where(F.col("_rank") == 1)
    else:
        ranked = hourly.withColumn("_max", F.max("_mean").over(w)).where(F.col("_mean") == F.col("_max"))
    return ranked.select(
        key,
        F.col("hour_max_temp").cast("int").alias("hour_max_temp"),
        (F.col("hour_max_temp") - F.lit(peak_hour)).cast("int").alias("hour_offset"),
    )


def hourly_runs(
    df: DataFrame, keys: Sequence[str], ts: str = "timestamp", min_hours: int = 1
) -> DataFrame:
    """Maximal runs of consecutive whole hours per key, from rows that hold a condition.

    ``df`` has at most one row per key and hour, each an hour where the
    condition holds. Within a key, hours whose offset from their row number
    is equal belong to one run (gaps and islands). The window is per key
    over hourly rows, so it is bounded by the time span. Returns (keys...,
    ``run_start``, ``run_end``, ``hours``) for runs of at least ``min_hours``.
    """
    hour_index = (epoch_micros(ts) / 3_600_000_000).cast("long")
    order = Window.partitionBy(*keys).orderBy(ts)
    tagged = df.select(*keys, ts, (hour_index - F.row_number().over(order)).alias("_run"))
    runs = tagged.groupBy(*keys, "_run").agg(
        F.min(ts).alias("run_start"), F.max(ts).alias("run_end"), F.count(F.lit(1)).alias("hours")
    )
    return runs.where(F.col("hours") >= min_hours).select(*keys, "run_start", "run_end", "hours")
