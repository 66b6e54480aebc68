"""Feature derivation on DataFrames: weather, building and local-time features,
quantile binning, model roles and categorical labels.

Everything is a projection over the input, so these steps add no shuffle to
the plan they are part of; quantile binning adds one exact-quantile job for
the edges, whose small result is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.config import (
    CATEGORICAL_ID_COLUMNS,
    CYCLIC_PERIODS,
    NEVER_FEATURE_COLUMNS,
    NUMERIC_FEATURE_COLUMNS,
)
from meterwise.functions import features as fx
from meterwise.operators.joins import broadcast_if_small
from meterwise.operators.quantiles import quantile_edges


def add_weather_features(df: DataFrame) -> DataFrame:
    """Precipitation bin, cyclic wind direction and square-root wind speed."""
    period = CYCLIC_PERIODS["wind_direction"]
    return df.withColumns(
        {
            "precip_depth_1_hr_bin": fx.precip_bin("precip_depth_1_hr"),
            "wind_direction_sin": fx.cyclic_sin("wind_direction", period),
            "wind_direction_cos": fx.cyclic_cos("wind_direction", period),
            "wind_speed_sqrt": fx.safe_sqrt("wind_speed"),
        }
    )


def add_building_features(df: DataFrame) -> DataFrame:
    """Age, log floor area (log1p and ln), log1p floor count and floor-count bin."""
    return df.withColumns(
        {
            "building_age": fx.building_age("year_built"),
            "square_feet_log1p": fx.safe_log1p("square_feet"),
            "square_feet_ln": fx.safe_ln("square_feet"),
            "floor_count_log1p": fx.safe_log1p("floor_count"),
            "floor_count_bin": fx.floor_count_bin("floor_count"),
        }
    )


def add_cyclic(df: DataFrame, columns: Sequence[str] = ("month", "dayofweek", "hour")) -> DataFrame:
    """``{c}_sin`` and ``{c}_cos`` of 2*pi*c/period for each calendar column."""
    out = {}
    for c in columns:
        out[f"{c}_sin"] = fx.cyclic_sin(c, CYCLIC_PERIODS[c])
        out[f"{c}_cos"] = fx.cyclic_cos(c, CYCLIC_PERIODS[c])
    return df.withColumns(out)


def day_flag_column(df: DataFrame) -> str:
    """The time column calendar flags use: local time when present, else UTC."""
    return "timestamp_local" if "timestamp_local" in df.columns else "timestamp"


def flag_holidays(df: DataFrame, ts: str, calendar: DataFrame | None = None) -> DataFrame:
    """Add ``is_holiday``: 1 where the date of ``ts`` is a holiday, else 0, also for a null time.

    ``calendar`` is a table whose column ``dt`` lists the holidays and may repeat them; it replaces the built-in rules.
    """
    if calendar is None:
        return df.withColumn("is_holiday", fx.is_holiday(ts))
    dates = calendar.select(F.to_date("dt").alias("_holiday")).where("_holiday is not null").distinct()
    marked = df.join(broadcast_if_small(dates), F.to_date(ts) == F.col("_holiday"), "left")
    return marked.withColumn("is_holiday", F.col("_holiday").isNotNull().cast("int")).drop("_holiday")


def add_day_flags(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """``is_holiday`` (see :func:`flag_holidays`) and ``is_weekend`` (null for null day).

    ``is_weekend`` uses an existing ``dayofweek`` column when there is one.
    """
    ts = day_flag_column(df)
    dow = F.col("dayofweek") if "dayofweek" in df.columns else F.weekday(ts)
    return flag_holidays(df, ts, calendar).withColumn("is_weekend", fx.is_weekend_day(dow))


def bin_by_edges(value: Column, edges: Sequence[float]) -> Column:
    """0-based bin of ``value`` among ascending ``edges``, right-closed, as text.

    A value equal to the lowest edge is bin 0; otherwise bin i holds
    (edge_i, edge_i+1]. Null values and values outside the edges give 'none'.
    The edges are literals, so the bin is one CASE expression inside code
    generation.
    """
    if not edges:
        return F.lit("none")
    out = F.when(value.isNull() | (value < F.lit(edges[0])) | (value > F.lit(edges[-1])), F.lit("none"))
    if len(edges) == 1:
        return out.otherwise(F.lit("0"))
    for i, upper in enumerate(edges[1:]):
        out = out.when(value <= F.lit(upper), F.lit(str(i)))
    return out.otherwise(F.lit("none"))


def learned_edges(df: DataFrame, value: str, bins: int, weight: str | None = None) -> list[float]:
    """The merged exact quantile edges of ``value``: at most bins + 1 numbers reach the driver.

    With ``weight``, a row counts as that many.
    """
    edges = quantile_edges(df.withColumn(value, F.col(value).cast("double")), value, bins, weight=weight)
    return [float(r["edge"]) for r in edges.orderBy("edge_index").collect()]


def add_quantile_bin(df: DataFrame, value: str, bins: int, edges_from: DataFrame | None = None) -> DataFrame:
    """Add ``bin_{value}``: the value's quantile bin, edges learned on ``edges_from``."""
    edges = learned_edges(edges_from if edges_from is not None else df, value, bins)
    return df.withColumn(f"bin_{value}", bin_by_edges(F.col(value).cast("double"), edges))


def feature_role(name: str, dtype: T.DataType) -> str | None:
    """Model role of one column by the first matching rule, or None."""
    if name in NEVER_FEATURE_COLUMNS:
        return None
    if name.endswith("_sin") or name.endswith("_cos"):
        return "categorical_cyclic"
    if isinstance(dtype, T.StringType):
        return "categorical"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return None
    if name in CATEGORICAL_ID_COLUMNS:
        return "categorical"
    if name in NUMERIC_FEATURE_COLUMNS or "_lag_" in name:
        return "numeric"
    return None


def feature_roles(schema: T.StructType) -> list[tuple[int, str, str | None]]:
    """(position, column, role) for every column of a schema, in order."""
    return [(i, f.name, feature_role(f.name, f.dataType)) for i, f in enumerate(schema.fields)]


def select_features(df: DataFrame, role: str, passthrough: Sequence[str] = ()) -> DataFrame:
    """Keep the columns of one role, plus ``passthrough`` columns to identify rows."""
    if role not in ("categorical", "categorical_cyclic", "numeric"):
        raise ValueError("role must be 'categorical', 'categorical_cyclic' or 'numeric'")
    keep = [name for _, name, r in feature_roles(df.schema) if r == role]
    extra = [c for c in passthrough if c not in keep]
    return df.select(*extra, *keep)


def categorical_labels(df: DataFrame, columns: Sequence[str] = CATEGORICAL_ID_COLUMNS) -> DataFrame:
    """Integer id and calendar columns that are present become decimal text; null stays null."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.col(c).cast("string") for c in columns if c in types and isinstance(types[c], numeric)}
    )
