"""Spark ML transformers for the model feature table.

``FeaturePreprocessor`` derives features with nine switchable steps,
``FeatureSelector`` keeps the columns of one model role and
``CategoricalLabeler`` turns id and calendar integers into labels. These
three are stateless projections, so ``fit`` learns nothing. ``ColumnTypes``
learns the columns of a training table and their types, so that every table
its model prepares has the same schema. All save and load with the standard
ML persistence and chain in a ``Pipeline``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.config import CATEGORICAL_ID_COLUMNS, CYCLIC_PERIODS, FEATURE_DROP_COLUMNS
from meterwise.functions import features as fx
from meterwise.operators.features import categorical_labels, select_features
from meterwise.operators.joins import add_time_segments
from meterwise.operators.quality import narrow_type_report, narrow_types

_SWITCHES = (
    "bin_precip",
    "building_age",
    "local_time_segments",
    "cyclic_transform_local_time",
    "cyclic_transform_wind_direction",
    "log_square_feet",
    "sqrt_wind_speed",
    "flag_holiday",
    "flag_weekend",
)


class FeaturePreprocessor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Derive model features; each step can be switched off.

    Steps, in order: precipitation bin, building age, local month/weekday/hour,
    their sin/cos, sin/cos of wind direction, log1p floor area, square-root
    wind speed, holiday flag, weekend flag. Consumed columns and the target,
    key and time columns are dropped last (so the weekend flag still sees
    ``dayofweek``), then the two transformed measures are renamed. With
    ``narrowTypes`` the numeric columns are cast to the narrowest type that
    holds their range, which costs one extra aggregate job.
    """

    bin_precip = Param(Params._dummy(), "bin_precip", "bin precipitation depth", TypeConverters.toBoolean)
    building_age = Param(Params._dummy(), "building_age", "age from year built", TypeConverters.toBoolean)
    local_time_segments = Param(Params._dummy(), "local_time_segments", "local calendar parts", TypeConverters.toBoolean)
    cyclic_transform_local_time = Param(
        Params._dummy(), "cyclic_transform_local_time", "sin/cos of calendar parts", TypeConverters.toBoolean
    )
    cyclic_transform_wind_direction = Param(
        Params._dummy(), "cyclic_transform_wind_direction", "sin/cos of wind direction", TypeConverters.toBoolean
    )
    log_square_feet = Param(Params._dummy(), "log_square_feet", "log1p of floor area", TypeConverters.toBoolean)
    sqrt_wind_speed = Param(Params._dummy(), "sqrt_wind_speed", "square root of wind speed", TypeConverters.toBoolean)
    flag_holiday = Param(Params._dummy(), "flag_holiday", "public holiday flag", TypeConverters.toBoolean)
    flag_weekend = Param(Params._dummy(), "flag_weekend", "weekend flag", TypeConverters.toBoolean)
    narrowTypes = Param(Params._dummy(), "narrowTypes", "narrow numeric types", TypeConverters.toBoolean)
    passthrough = Param(Params._dummy(), "passthrough", "columns kept to identify rows", TypeConverters.toListString)

    @keyword_only
    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(**{s: True for s in _SWITCHES}, narrowTypes=True, passthrough=[])
        self._set(**self._input_kwargs)

    def _on(self, name: str) -> bool:
        return bool(self.getOrDefault(getattr(self, name)))

    def _transform(self, df: DataFrame) -> DataFrame:
        drop = list(FEATURE_DROP_COLUMNS)
        rename = {}
        x = df
        if self._on("bin_precip") and "precip_depth_1_hr" in x.columns:
            x = x.withColumn("precip_depth_1_hr_bin", fx.precip_bin("precip_depth_1_hr"))
            drop.append("precip_depth_1_hr")
        if self._on("building_age") and "year_built" in x.columns:
            x = x.withColumn("building_age", fx.building_age("year_built"))
            drop.append("year_built")
        if self._on("local_time_segments") and "timestamp_local" in x.columns:
            x = add_time_segments(x, "timestamp_local")
        if self._on("cyclic_transform_local_time"):
            for c in ("month", "dayofweek", "hour"):
                if c in x.columns:
                    x = x.withColumns(
                        {f"{c}_sin": fx.cyclic_sin(c, CYCLIC_PERIODS[c]), f"{c}_cos": fx.cyclic_cos(c, CYCLIC_PERIODS[c])}
                    )
                    drop.append(c)
        if self._on("cyclic_transform_wind_direction") and "wind_direction" in x.columns:
            p = CYCLIC_PERIODS["wind_direction"]
            x = x.withColumns(
                {"wind_direction_sin": fx.cyclic_sin("wind_direction", p), "wind_direction_cos": fx.cyclic_cos("wind_direction", p)}
            )
            drop.append("wind_direction")
        if self._on("log_square_feet") and "square_feet" in x.columns:
            x = x.withColumn("square_feet", fx.safe_log1p("square_feet"))
            rename["square_feet"] = "square_feet_log1p"
        if self._on("sqrt_wind_speed") and "wind_speed" in x.columns:
            x = x.withColumn("wind_speed", fx.safe_sqrt("wind_speed"))
            rename["wind_speed"] = "wind_speed_sqrt"
        if self._on("flag_holiday") and any(c in x.columns for c in ("timestamp_local", "timestamp")):
            ts = "timestamp_local" if "timestamp_local" in x.columns else "timestamp"
            x = x.withColumn("is_holiday", fx.is_holiday(ts))
        if self._on("flag_weekend") and any(c in x.columns for c in ("dayofweek", "timestamp_local", "timestamp")):
            dow = F.col("dayofweek") if "dayofweek" in x.columns else F.weekday(
                "timestamp_local" if "timestamp_local" in x.columns else "timestamp"
            )
            x = x.withColumn("is_weekend", fx.is_weekend_day(dow))
        keep = set(self.getOrDefault(self.passthrough))
        x = x.drop(*[c for c in drop if c in x.columns and c not in keep])
        x = x.withColumnsRenamed({k: v for k, v in rename.items() if k in x.columns})
        if self.getOrDefault(self.narrowTypes):
            protected = keep | {"row_id", "building_id"}
            report = narrow_type_report(x.drop(*[c for c in protected if c in x.columns]), "features")
            chosen = {r["column_name"]: r["narrow_type"] for r in report.collect()}
            x = narrow_types(x, chosen)
        return x


class FeatureSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the columns of one model role: categorical, categorical_cyclic or numeric."""

    featureType = Param(Params._dummy(), "featureType", "model role to keep", TypeConverters.toString)
    passthrough = Param(Params._dummy(), "passthrough", "columns kept to identify rows", TypeConverters.toListString)

    @keyword_only
    def __init__(self, featureType: str = "numeric", passthrough: list[str] | None = None):
        super().__init__()
        self._setDefault(featureType="numeric", passthrough=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return select_features(df, self.getOrDefault(self.featureType), self.getOrDefault(self.passthrough))


class CategoricalLabeler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turn integer id and calendar columns into text labels for categorical encoders."""

    @keyword_only
    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        return categorical_labels(df)


class ColumnTypesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Give a table exactly the columns and types that :class:`ColumnTypes` learned, in their order.

    A missing column raises ValueError. A value that its column's type can't hold fails the job with a message that
    names both. ``passthrough`` columns come first, as they are, where the table has them.
    """

    columnTypes = Param(Params._dummy(), "columnTypes", "name and type of each column", TypeConverters.toListString)
    passthrough = Param(Params._dummy(), "passthrough", "columns kept to identify rows", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columnTypes: list[str] | None = None, passthrough: list[str] | None = None):
        super().__init__()
        self._setDefault(columnTypes=[], passthrough=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        types = dict(t.rsplit(" ", 1) for t in self.getOrDefault(self.columnTypes))
        if missing := [c for c in types if c not in df.columns]:
            raise ValueError(f"columns missing from the table: {', '.join(missing)}")
        out = [F.col(c) for c in self.getOrDefault(self.passthrough) if c in df.columns and c not in types]
        for name, kind in types.items():
            value = F.col(f"`{name}`")
            if df.select(value).dtypes[0][1] == kind:  # every value fits
                out.append(value.alias(name))
                continue
            held = value.try_cast(kind)
            text = value.cast("string")
            lost = held.isNull() | ((F.abs(held.try_cast("double")) == float("inf")) & (text != held.cast("string")))
            if kind in ("tinyint", "smallint", "int", "bigint"):
                lost = lost | (held.cast("double") != value.try_cast("double"))
            problem = F.raise_error(F.concat(F.lit(f"column {name}: "), text, F.lit(f" does not fit {kind}"))).cast(kind)
            out.append(F.when(value.isNotNull() & lost, problem).otherwise(held).alias(name))
        return df.select(*out)


class ColumnTypes(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learn a table's columns and, for integers, the narrowest type that holds their range.

    Ids and all other columns keep their type, as later ids may be larger; with ``narrowFloats``, floating columns become single precision where their range
    allows. The ranges take one aggregate over the table.
    """

    passthrough = Param(Params._dummy(), "passthrough", "columns kept to identify rows", TypeConverters.toListString)
    narrowFloats = Param(Params._dummy(), "narrowFloats", "allow single precision", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, passthrough: list[str] | None = None, narrowFloats: bool = False):
        super().__init__()
        self._setDefault(passthrough=[], narrowFloats=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ColumnTypesModel:
        passthrough = self.getOrDefault(self.passthrough)
        learned = df.drop(*passthrough)
        types = dict(learned.dtypes)
        for r in narrow_type_report(learned, "features").collect():
            is_float = r["narrow_type"] in ("FLOAT", "DOUBLE")
            if self.getOrDefault(self.narrowFloats) if is_float else r["column_name"] not in CATEGORICAL_ID_COLUMNS:
                types[r["column_name"]] = r["narrow_type"].lower()
        return ColumnTypesModel(columnTypes=[f"{c} {t}" for c, t in types.items()], passthrough=passthrough)
