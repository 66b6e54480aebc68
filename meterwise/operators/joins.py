"""Star-schema enrichment: readings to buildings to site weather, plus local time.

Join strategy. A dimension is broadcast only after a bounded check of its
size (``limit(n + 1).count()`` or a row estimate from the grid's shape), so
the readings are then scanned once with no shuffle at all. A dimension
above the bound is joined by shuffle, with the rows of hot buildings spread
over several tasks. Site clock offsets are joined to the buildings first, so
the readings need no join of their own by site for them. Per-site weather
windows run on the small weather grid, never on reading-level rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.config import DEFAULT_LAG_VARS, DEFAULT_MAX_LAG, WEATHER_MEASURES
from meterwise.functions.time import shift_hours, weekday
from meterwise.operators.timeseries import add_lags, fill_weather, hourly_grid
from meterwise.sources.sinks import checkpointed

BUILDING_COLUMNS = ("site_id", "primary_use", "square_feet", "year_built", "floor_count")
TIME_SEGMENTS = ("month", "dayofweek", "hour")

# Largest dimension broadcast to every executor, in rows and in estimated bytes.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven under ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, rows_per_task: int = 4_000_000, max_keys: int = 100_000) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, each with the number of tasks (``_salts``) to spread it over.

    One count per key, combined map-side. The largest ``max_keys`` are returned, so the table can be broadcast;
    a key left out is only joined in fewer, larger tasks.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    largest = counts.where(F.col("_n") > rows_per_task).orderBy(F.desc("_n"), key).limit(max_keys)
    return checkpointed(largest.select(key, F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_salts")))


def salted_join(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    rows_per_task: int = 4_000_000,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join by ``key`` in which no task receives all rows of a hot key.

    Rows of a hot key get a salt from a hash of the whole row (deterministic, so a recomputed task gives the same
    split), out of as many as its share of the rows asks for; the key's ``dim`` rows are copied once per salt. Rows
    without a key match nothing and are spread as well. Every other key keeps salt 0. ``hot`` names the hot keys, as
    :func:`hot_keys` does, where the caller knows them already.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    salts = F.lit(1)
    if hot is None:
        hot = hot_keys(big, key, rows_per_task)
    if not hot.isEmpty():
        hot = F.broadcast(hot)
        big, dim = big.join(hot, key, "left"), dim.join(hot, key, "left")
        salts = F.coalesce("_salts", F.lit(1))
    spread = F.when(F.col(key).isNull(), F.lit(1024)).otherwise(salts)
    salted = big.withColumn("_salt", F.pmod(row_hash, spread).cast("int")).drop("_salts")
    copies = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def join_by_building(
    targets: DataFrame, dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, sized: DataFrame | None = None
) -> DataFrame:
    """Left join of ``dim``, which has one row per ``building_id``.

    A table proven small is broadcast. A larger one is joined by shuffle, with hot buildings spread over several
    tasks (see :func:`salted_join`). ``sized`` is a cheaper table with as many rows as ``dim``, to be counted
    in its place.
    """
    if targets.isStreaming:  # each micro-batch is bounded, and a stream's rows can't be counted ahead
        return targets.join(dim, "building_id", "left")
    if has_at_most(dim if sized is None else sized, max_rows):
        return targets.join(F.broadcast(dim), "building_id", "left")
    return salted_join(targets, dim, "building_id")


def semi_join_buildings(
    targets: DataFrame, buildings: DataFrame, predicate, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Rows of ``targets`` whose building passes ``predicate``; no building column is added."""
    keep = buildings.where(predicate).select("building_id")
    if has_at_most(keep, max_rows):
        return targets.join(F.broadcast(keep), "building_id", "left_semi")
    marked = salted_join(targets, keep.distinct().withColumn("_keep", F.lit(True)), "building_id")
    return marked.where("_keep").select(targets.columns)


def align_local_time(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``timestamp_local``, which is ``ts`` less the row's ``hour_offset``."""
    return df.withColumn("timestamp_local", shift_hours(F.col(ts), -F.col("hour_offset")))


def add_time_segments(df: DataFrame, ts: str = "timestamp_local") -> DataFrame:
    """month 1-12, dayofweek with Monday = 0, and hour 0-23 of ``ts``; null time gives nulls."""
    return df.withColumns(
        {
            "month": F.month(ts).cast("int"),
            "dayofweek": weekday(ts).cast("int"),
            "hour": F.hour(ts).cast("int"),
        }
    )


def weather_features_grid(
    weather: DataFrame,
    lag_vars: Sequence[str] = DEFAULT_LAG_VARS,
    max_lag: int = DEFAULT_MAX_LAG,
    measures: Sequence[str] = WEATHER_MEASURES,
) -> DataFrame:
    """Gap-filled site-hour weather with lags taken over the filled grid."""
    return add_lags(fill_weather(weather, measures), lag_vars, max_lag)


def grid_row_estimate(weather: DataFrame, key: str = "site_id", ts: str = "timestamp") -> int:
    """Exact row count of the hourly grid (keys times hours), from one small aggregate."""
    row = weather.agg(
        F.count_distinct(key).alias("keys"),
        F.min(F.to_date(ts)).alias("lo"),
        F.max(F.to_date(ts)).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return 0
    days = (row["hi"] - row["lo"]).days + 1
    return int(row["keys"]) * days * 24


def join_grid_by_shuffle(rows: DataFrame, grid: DataFrame, spread: int = 1024) -> DataFrame:
    """Left join of rows to the weather grid on (site_id, timestamp) by shuffle.

    Rows with a null site or time can never match a grid hour, but a null key
    would send all of them to one partition. They get sentinel keys instead,
    spread over ``spread`` values by a hash of the row, that no grid cell can
    have (a site id near the bottom of the BIGINT range, a time in year 1).
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(spread))
    year_one = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    keyed = rows.withColumns(
        {
            "_site_key": F.coalesce(F.col("site_id"), F.lit(-(2**62)) - bucket),
            "_hour_key": F.coalesce(
                F.col("timestamp"), year_one + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), bucket.cast("int"))
            ),
        }
    )
    cells = grid.withColumnRenamed("site_id", "_site_key").withColumnRenamed("timestamp", "_hour_key")
    return keyed.join(cells, ["_site_key", "_hour_key"], "left").drop("_site_key", "_hour_key")


def join_weather(
    rows: DataFrame,
    weather: DataFrame | None,
    lag_vars: Sequence[str] = DEFAULT_LAG_VARS,
    max_lag: int = DEFAULT_MAX_LAG,
    measures: Sequence[str] = WEATHER_MEASURES,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    grid: DataFrame | None = None,
) -> DataFrame:
    """Left join of rows that have a site_id and a timestamp to the gap-filled weather of that site and hour.

    The grid is built from ``weather``, unless a finished one is given. Only a grid proven small is broadcast.
    """
    if grid is None:
        grid = weather_features_grid(weather, lag_vars, max_lag, measures)
        small = grid_row_estimate(weather) * (8 * len(grid.columns) + 16) <= max_broadcast_bytes
    else:
        small = has_at_most(grid, max_broadcast_bytes // (8 * len(grid.columns) + 16))
    if small:
        return rows.join(F.broadcast(grid), ["site_id", "timestamp"], "left")
    return join_grid_by_shuffle(rows, grid)


def combine_data(
    targets: DataFrame,
    buildings: DataFrame,
    weather: DataFrame | None,
    offsets: DataFrame | None,
    lag_vars: Sequence[str] = DEFAULT_LAG_VARS,
    max_lag: int = DEFAULT_MAX_LAG,
    measures: Sequence[str] = WEATHER_MEASURES,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    grid: DataFrame | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Model-ready rows: one per target row, with building, weather, lags and local time.

    ``targets`` are loaded readings or requests; ``weather`` is the loaded
    weather of the same dataset; ``offsets`` are site offsets learned on
    training weather. Weather matches on site and an exact grid hour, so
    null or between-hour times and times outside the grid get null weather
    but still get the site's offset and local time.

    Every join is a left join on a key that is unique on the right, so the
    row count is that of ``targets``. Passing ``weather=None`` or
    ``offsets=None`` leaves out that join and its columns, for jobs that
    need only the reading and building side. A precomputed ``grid`` (the
    output of :func:`weather_features_grid`, for example a written table)
    replaces the one built from ``weather``, as a stream does so the grid is
    not rebuilt for every micro-batch.
    """
    attributes = buildings.select("building_id", *BUILDING_COLUMNS)
    if offsets is not None:  # joined to the buildings, which are far fewer than the targets
        site_offsets = broadcast_if_small(offsets.select("site_id", "hour_offset"), max_broadcast_rows)
        attributes = attributes.join(site_offsets, "site_id", "left")
    enriched = join_by_building(targets, attributes, max_broadcast_rows, sized=buildings)
    weather_cols: list[str] = []
    if grid is not None or weather is not None:
        before = enriched.columns
        enriched = join_weather(enriched, weather, lag_vars, max_lag, measures, max_broadcast_bytes, grid)
        weather_cols = [c for c in enriched.columns if c not in before]
    local_cols: list[str] = []
    if offsets is not None:
        enriched = add_time_segments(align_local_time(enriched))
        local_cols = ["hour_offset", "timestamp_local", *TIME_SEGMENTS]
    return enriched.select(*targets.columns, *BUILDING_COLUMNS, *weather_cols, *local_cols)


__all__ = [
    "BUILDING_COLUMNS",
    "add_time_segments",
    "align_local_time",
    "broadcast_if_small",
    "combine_data",
    "has_at_most",
    "hourly_grid",
    "join_by_building",
    "join_weather",
    "semi_join_buildings",
    "weather_features_grid",
]
