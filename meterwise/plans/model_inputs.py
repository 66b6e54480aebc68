"""Jobs that prepare a forecasting model's inputs and look for readings that would mislead it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.config import DEFAULT_LAG_VARS, DEFAULT_MAX_LAG
from meterwise.functions import features as fx
from meterwise.operators.features import (
    add_building_features,
    add_cyclic,
    add_day_flags,
    add_weather_features,
    bin_by_edges,
    feature_roles,
)
from meterwise.operators.features import select_features as of_role
from meterwise.operators.joins import broadcast_if_small, join_by_building
from meterwise.operators.quality import tag_problems
from meterwise.operators.quantiles import exact_quantiles, quantile_edges
from meterwise.operators.transformers import ColumnTypes, ColumnTypesModel
from meterwise.plans.combined import combined_test_rows, combined_training_rows, site_hours
from meterwise.plans.loading import dedupe_readings
from meterwise.session import new_table_path
from meterwise.sources.sinks import checkpointed, write_table
from meterwise.sources.tables import load_buildings, load_readings

_LAGS = [f"{v}_lag_{k}" for k in range(1, DEFAULT_MAX_LAG + 1) for v in DEFAULT_LAG_VARS]
MODEL_FEATURES = (
    ["building_id", "site_id", "primary_use", "square_feet_log1p", "floor_count", "air_temperature", "cloud_coverage"]
    + ["dew_temperature", "sea_level_pressure", "wind_speed_sqrt", *_LAGS, "precip_depth_1_hr_bin", "building_age"]
    + [f"{c}_{f}" for c in ("month", "dayofweek", "hour", "wind_direction") for f in ("sin", "cos")]
    + ["is_holiday", "is_weekend"]
)
#: Quantile bins per feature whose effect on daily means is profiled.
PROFILED_BINS = {
    "building_age": 6,
    "air_temperature": 10,
    "cloud_coverage": 4,
    "dew_temperature": 10,
    "sea_level_pressure": 8,
    "wind_direction": 8,
    "wind_speed": 8,
}


def add_model_features(rows: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add the features of combined rows, training or test alike; column types never depend on the values.

    A ``calendar`` of holidays (column dt) replaces the built-in rules.
    """
    return add_day_flags(add_cyclic(add_weather_features(add_building_features(rows))), calendar)


def feature_tables(spark: SparkSession, data_dir: str, calendar: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write and return the feature tables of all training and all test rows, which have equal columns and types.

    The types are learned on the training rows; the learned model is saved beside the tables and prepares both.
    """
    train, test = (add_model_features(rows(spark, data_dir), calendar).select(*MODEL_FEATURES) for rows in (combined_training_rows, combined_test_rows))
    train = checkpointed(train)
    path = new_table_path(spark, "feature_types")
    ColumnTypes().fit(train).write().save(path)
    types = ColumnTypesModel.load(path)
    return write_table(types.transform(train), "training_features"), write_table(types.transform(test), "test_features")


def _value_counts(table: DataFrame, roles: dict[str, str], name: str) -> DataFrame:
    """Rows of a table by feature and value, nulls included; categories as text, the rest as numbers."""
    values = []
    for c, role in roles.items():
        text = F.col(c).cast("string") if role == "categorical" else F.lit(None).cast("string")
        number = F.lit(None).cast("double") if role == "categorical" else F.round(F.col(c).cast("double"), 9)
        values.append(F.struct(F.lit(c).alias("feature"), text.alias("text"), number.alias("number")))
    return table.select(F.inline(F.array(*values))).groupBy("feature", "text", "number").agg(F.count("*").alias(name))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of the test rows departs from the training rows.

    ``new_share`` is the share of test values that training lacks: unknown categories, or numbers outside its range.
    ``distance`` is the total variation distance for categories, and the greatest gap between the two cumulative
    distributions (Kolmogorov-Smirnov) for numbers. Both leave out nulls, whose shares have columns of their own.
    """
    train, test = feature_tables(spark, data_dir)
    roles = {name: role for _, name, role in feature_roles(train.schema)}
    counts = _value_counts(train, roles, "train").unionByName(_value_counts(test, roles, "test"), allowMissingColumns=True)
    counts = counts.groupBy("feature", "text", "number").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("train", "test")))
    # values are ranked in ranges of equal size; each range goes on where the one before ends
    counts = checkpointed(counts.repartitionByRange("feature", "number", "text").withColumn("part", F.spark_partition_id()))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    sums = [F.sum(F.when(known, F.col(c))).alias(f"{c}_n") for c in ("train", "test")]
    limits = [f(F.when(F.col("train") > 0, F.col("number"))).alias(k) for k, f in (("least", F.min), ("greatest", F.max))]
    totals = counts.groupBy("feature").agg(*sums, *limits, F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"))
    values = counts.where(known)
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = values.groupBy("feature", "part").agg(F.sum("train").alias("a"), F.sum("test").alias("b"))
    starts = starts.select("feature", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab"))
    values = values.join(F.broadcast(starts), ["feature", "part"]).join(F.broadcast(totals), "feature")  # a row for each range and feature
    upto = Window.partitionBy("feature", "part").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    below = [(F.col(f"{s}0") + F.sum(c).over(upto)) / F.col(f"{c}_n") for s, c in (("a", "train"), ("b", "test"))]
    gaps = values.withColumn("gap", F.abs(below[0] - below[1]))
    share = F.abs(F.col("train") / F.col("train_n") - F.col("test") / F.col("test_n"))
    new = F.when(F.col("text").isNotNull(), F.col("train") == 0).otherwise(~F.col("number").between(F.col("least"), F.col("greatest")))
    found = gaps.groupBy("feature").agg(
        F.sum(F.when(F.coalesce(new, F.lit(True)), F.col("test")).otherwise(0)).alias("new"),
        F.when(F.count("text") > 0, F.sum(share) / 2).otherwise(F.max("gap")).alias("distance"),
    )
    both = (F.col("train_n") > 0) & (F.col("test_n") > 0)
    names = spark.createDataFrame(list(roles.items()), "feature string, role string")
    out = names.join(totals, "feature", "left").join(found, "feature", "left")
    nulls = [F.try_divide(F.col(f"{c}_rows") - F.coalesce(f"{c}_n", F.lit(0)), f"{c}_rows").alias(f"{c}_null_share") for c in ("train", "test")]
    return out.select("feature", "role", *nulls, F.when(both, F.col("new") / F.col("test_n")).alias("new_share"), F.when(both, F.col("distance")).alias("distance"))


def build_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the model's features for every test request."""
    rows = add_model_features(combined_test_rows(spark, data_dir))
    return write_table(rows.select("row_id", *MODEL_FEATURES), "test_features")


def select_features(spark: SparkSession, data_dir: str, role: str = "numeric") -> DataFrame:
    """The training features of one model role, beside the reading they explain."""
    rows = add_model_features(combined_training_rows(spark, data_dir))
    target = {c: F.col(c) for c in ("building_id", "meter", "timestamp", "meter_reading")}
    chosen = of_role(rows.select(*MODEL_FEATURES).limit(0), role).columns
    return rows.select(*target.values(), *(c for c in chosen if c not in target))


def daily_mean_by_feature_bin(spark: SparkSession, data_dir: str, drop_top: bool = False) -> DataFrame:
    """Daily mean clean reading per quantile bin of building age and six weather measures.

    With ``drop_top`` the highest edge of each feature is left out, so values above the one below it get 'none'.
    """
    clean = F.when(F.col("problem_tag") == 0, F.col("meter_reading"))
    sums = {"readings": F.count("*"), "clean": F.count_if(F.col("problem_tag") == 0), "n": F.count(clean), "total": F.sum(clean)}
    sums = [v.alias(k) for k, v in sums.items()]
    days = tag_problems(load_readings(spark, data_dir)).groupBy("building_id", F.to_date("timestamp").alias("dt")).agg(*sums)
    days = join_by_building(days, load_buildings(spark, data_dir)).withColumn("building_age", fx.building_age("year_built"))
    hours = site_hours(spark, data_dir, sums).withColumn("dt", F.to_date("timestamp"))
    long = []
    for rows in (days, hours):
        values = [F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 9).alias("value")) for c in PROFILED_BINS if c in rows.columns]
        long.append(rows.select("dt", "readings", "clean", "n", "total", F.inline(F.array(*values))))
    kept = ["feature", "dt", "value"]
    rows = checkpointed(long[0].union(long[1]).groupBy(*kept).agg(*(F.sum(c).alias(c) for c in ("readings", "clean", "n", "total"))))
    edges = {name: [] for name in PROFILED_BINS}
    for r in quantile_edges(rows, "value", PROFILED_BINS, by=["feature"], weight="readings").orderBy("edge_index").collect():  # one for each bin
        edges[r.feature].append(r.edge)
    bins = [F.when(F.col("feature") == c, bin_by_edges(F.col("value"), e[:-1] if drop_top else e)) for c, e in edges.items()]
    binned = rows.where("clean > 0 and dt is not null").groupBy("feature", "dt", F.coalesce(*bins).alias("bin"))
    return binned.agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean_reading"))


def meter_reading_outliers(spark: SparkSession, data_dir: str, spreads: float = 3.0) -> DataFrame:
    """Per building meter, how many readings lie far above the level of their meter type that day.

    Readings are taken per square foot. The level of a day is their median, its spread the median distance from it,
    scaled to a standard deviation. The outlying readings are written as a table of their own.
    """
    area = load_buildings(spark, data_dir).where("square_feet > 0").select("building_id", "square_feet")
    rows = dedupe_readings(spark, data_dir).where("meter_reading > 0 and meter_reading < double('infinity') and not isnan(meter_reading)")
    rows = rows.join(broadcast_if_small(area), "building_id").withColumn("dt", F.to_date("timestamp"))
    rows = checkpointed(rows.select("building_id", "meter", "timestamp", "dt", "meter_reading", (F.col("meter_reading") / F.col("square_feet")).alias("intensity")))
    day = ["meter", "dt"]

    def with_median(df: DataFrame, value: str, name: str) -> DataFrame:
        known = df.where(F.col("meter").isNotNull() & F.col("dt").isNotNull())
        medians = exact_quantiles(known, value, [0.5], by=day).select(*day, F.col("value").alias(name))
        return known.join(broadcast_if_small(medians), day)

    rows = with_median(rows, "intensity", "level").withColumn("distance", F.abs(F.col("intensity") - F.col("level")))
    rows = with_median(rows, "distance", "spread")
    far = F.col("intensity") > F.col("level") + spreads * 1.4826 * F.col("spread")
    rows = checkpointed(rows.withColumn("outlier", far).withColumn("ratio", F.col("intensity") / F.col("level")))
    write_table(rows.where("outlier").select("building_id", "meter", "timestamp", "meter_reading", "intensity", "level"), "outlying_readings")
    # a meter's series is bounded by the hours of the time span
    counts = rows.groupBy("building_id", "meter").agg(F.count("*").alias("readings"), F.count_if("outlier").alias("outliers"), F.median("ratio").alias("level_ratio"))
    share = (F.col("outliers") / F.col("readings")).alias("outlier_share")
    return counts.select("building_id", "meter", "readings", "outliers", share, "level_ratio")
