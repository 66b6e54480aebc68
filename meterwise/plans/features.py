"""Jobs that derive model features and the statistics used to design them.

Jobs that learn something from the combined rows (quantile edges,
histogram bounds) first count readings per building, per building and day
or per site and hour, and work on these far fewer weighted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.config import (
    CORRELATION_BASE_COLUMNS,
    CORRELATION_LAG_VARS,
    DEFAULT_MAX_LAG,
    HISTOGRAM_BIN_COUNTS,
    QUANTILE_BIN_COUNTS,
    WEATHER_MEASURES,
)
from meterwise.functions import features as fx
from meterwise.operators.features import (
    add_building_features,
    add_cyclic,
    add_day_flags,
    bin_by_edges,
    learned_edges,
    categorical_labels as label_categoricals,
    feature_roles as roles_of,
)
from meterwise.operators.joins import join_by_building
from meterwise.operators.quantiles import approx_quantiles, bin_fractions, quantile_edges, value_counts
from meterwise.operators.quality import tag_problems
from meterwise.operators.stats import binned_density, column_sums, correlations, equal_width_histogram, fixed_histogram, kernel_density, pair_moments
from meterwise.operators.transformers import FeaturePreprocessor
from meterwise.plans.combined import combined_training_rows, site_hours
from meterwise.plans.profiles import daily_mean_by_time_segment
from meterwise.sources.sinks import checkpointed
from meterwise.sources.tables import load_buildings, load_readings


def building_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, log floor area, log floor count and floor-count bin per building."""
    feats = add_building_features(load_buildings(spark, data_dir))
    return feats.select(
        "building_id", "building_age", "square_feet_log1p", "square_feet_ln", "floor_count_log1p", "floor_count_bin"
    )


def local_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclic local month, weekday and hour, and holiday and weekend flags, per combined row."""
    rows = combined_training_rows(spark, data_dir, with_weather=False)
    feats = add_day_flags(add_cyclic(rows))
    return feats.select(
        "building_id",
        "meter",
        "timestamp",
        "timestamp_local",
        "month_sin",
        "month_cos",
        "dayofweek_sin",
        "dayofweek_cos",
        "hour_sin",
        "hour_cos",
        "is_holiday",
        "is_weekend",
    )


def quantile_bins(spark: SparkSession, data_dir: str, bins: int = 8) -> DataFrame:
    """Each building's floor-area quantile bin, with edges from all combined training rows."""
    counted = load_readings(spark, data_dir).groupBy("building_id").agg(F.count(F.lit(1)).alias("readings"))
    rows = combined_training_rows(spark, data_dir, readings=counted, with_weather=False, with_local_time=False)
    edges = learned_edges(rows, "square_feet", bins, weight="readings")
    b = load_buildings(spark, data_dir)
    return b.select(
        "building_id", "square_feet", bin_by_edges(F.col("square_feet").cast("double"), edges).alias("bin_square_feet")
    )


def _building_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and day: all readings, the clean ones, and count and sum of the clean values, beside its attributes."""
    value = F.when(F.col("problem_tag") == 0, F.col("meter_reading"))
    days = tag_problems(load_readings(spark, data_dir)).groupBy("building_id", F.to_date("timestamp").alias("dt"))
    days = days.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("problem_tag") == 0).alias("clean"),
        F.count(value).alias("values"),
        F.sum(value).alias("total"),
    )
    return checkpointed(combined_training_rows(spark, data_dir, readings=days, with_weather=False, with_local_time=False))


def daily_mean_by_area_bin(spark: SparkSession, data_dir: str, bins: int = 8) -> DataFrame:
    """Daily mean clean reading per floor-area quantile bin; edges from all combined rows."""
    days = _building_days(spark, data_dir)
    edges = learned_edges(days, "square_feet", bins, weight="readings")
    area_bin = bin_by_edges(F.col("square_feet").cast("double"), edges).alias("bin_square_feet")
    clean = days.where((F.col("clean") > 0) & F.col("dt").isNotNull())
    return clean.groupBy("dt", area_bin).agg(F.try_divide(F.sum("total"), F.sum("values")).alias("mean_reading"))


def daily_area_by_age_bin(spark: SparkSession, data_dir: str, bins: int = 6) -> DataFrame:
    """Daily mean floor area of clean readings per building-age quantile bin."""
    days = _building_days(spark, data_dir).withColumn("building_age", fx.building_age("year_built"))
    edges = learned_edges(days, "building_age", bins, weight="readings")
    age_bin = bin_by_edges(F.col("building_age").cast("double"), edges).alias("bin_building_age")
    clean = days.where((F.col("clean") > 0) & F.col("dt").isNotNull())
    known = F.when(F.col("square_feet").isNotNull(), F.col("clean"))
    area = F.sum(F.col("square_feet").cast("double") * F.col("clean"))
    return clean.groupBy("dt", age_bin).agg(F.try_divide(area, F.sum(known)).alias("mean_square_feet"))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model role of each column of the combined training table, in column order."""
    schema = combined_training_rows(spark, data_dir).schema
    roles = roles_of(schema)
    out_schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("role", T.StringType()),
        ]
    )
    return spark.createDataFrame(roles, out_schema)


def categorical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and calendar columns of combined training rows as text labels."""
    rows = combined_training_rows(spark, data_dir, with_weather=False)
    return label_categoricals(rows).select("building_id", "site_id", "meter", "timestamp", "month", "dayofweek", "hour")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table of the combined training rows, all nine derivations on.

    ``building_id`` is kept as the row's label column for encoders; the
    meter, target and time columns are dropped, as for model input. The
    combined rows are checkpointed first, so the range pass that narrows the
    types and the output read the same materialised rows.
    """
    rows = checkpointed(combined_training_rows(spark, data_dir))
    return FeaturePreprocessor().transform(rows)


def _profiled_long(rows: DataFrame, features, *others: str) -> DataFrame:
    cols = [F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in features]
    return rows.select(*others, F.explode(F.array(*cols)).alias("f")).select("f.feature", "f.value", *others)


def _with_profile_columns(rows: DataFrame) -> DataFrame:
    """Add the profiled features that derive from columns of ``rows``."""
    derived = {
        "building_age": ("year_built", fx.building_age),
        "square_feet_ln": ("square_feet", fx.safe_ln),
        "floor_count_log1p": ("floor_count", fx.safe_log1p),
        "wind_speed_sqrt": ("wind_speed", fx.safe_sqrt),
    }
    return rows.withColumns({c: make(source) for c, (source, make) in derived.items() if source in rows.columns})


def _feature_counts(spark: SparkSession, data_dir: str, features, clean: bool = False) -> DataFrame:
    """How many training readings, or clean ones, have each value of each feature: columns feature, value, readings.

    Building features are counted by building and weather features by site and hour, so no reading is joined to weather.
    """
    readings = [(F.count_if(F.col("problem_tag") == 0) if clean else F.count("*")).alias("readings")]
    counted = tag_problems(load_readings(spark, data_dir)).groupBy("building_id").agg(*readings)
    parts = join_by_building(counted, load_buildings(spark, data_dir)), site_hours(spark, data_dir, readings)
    parts = [_with_profile_columns(rows.where("readings > 0")) for rows in parts]
    long = [_profiled_long(rows, [f for f in features if f in rows.columns], "readings") for rows in parts]
    return value_counts(long[0].union(long[1]), "value", ["feature"], "readings").withColumnRenamed("_cnt", "readings")


def quantile_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact merged quantile edges of the profiled features over all combined rows."""
    bins = dict(QUANTILE_BIN_COUNTS)
    return quantile_edges(_feature_counts(spark, data_dir, bins), "value", bins, by=["feature"], weight="readings")


def approx_quantile_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantile edges of the profiled features, within 1% rank error, unmerged."""
    bins = dict(QUANTILE_BIN_COUNTS)
    rows = _with_profile_columns(combined_training_rows(spark, data_dir, with_local_time=False))
    long = _profiled_long(rows, list(bins))
    fractions = {name: bin_fractions(b) for name, b in bins.items()}
    q = approx_quantiles(long, "value", fractions, by=["feature"], accuracy=10000)
    return q.select("feature", "fraction", F.col("value").alias("edge"))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the profiled building and weather features over clean rows."""
    bins = dict(HISTOGRAM_BIN_COUNTS)
    counts = checkpointed(_feature_counts(spark, data_dir, bins, clean=True))
    return equal_width_histogram(counts, bins, group="feature", weight="readings").select(
        "feature", "bin", "bin_low", "bin_high", "count"
    )


def histogram(spark: SparkSession, data_dir: str, bins: int = 12) -> DataFrame:
    """Equal-width bins of air temperature over clean combined training rows."""
    hours = site_hours(spark, data_dir, [F.count_if(F.col("problem_tag") == 0).alias("clean")]).where("clean > 0")
    counts = checkpointed(value_counts(hours, "air_temperature", weight="clean"))
    return equal_width_histogram(counts, bins, value="air_temperature", weight="_cnt")


def grouped_histogram_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter type, counts of raw readings in 14 bins from -20 to 500."""
    rows = load_readings(spark, data_dir).where(F.col("meter").isNotNull() & F.col("meter_reading").isNotNull())
    return fixed_histogram(rows, "meter_reading", -20.0, 500.0, 14, by=["meter"])


def grouped_histogram_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter type, counts of log1p readings in 29 bins from 0 to 18."""
    rows = load_readings(spark, data_dir).where(F.col("meter").isNotNull() & (F.col("meter_reading") > -1))
    rows = rows.select("meter", F.log1p("meter_reading").alias("log1p_reading"))
    return fixed_histogram(rows, "log1p_reading", 0.0, 18.0, 29, by=["meter"])


def density_summary(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density, per local hour, of the daily mean clean reading."""
    daily = daily_mean_by_time_segment(spark, data_dir).where(F.col("segment") == "hour")
    return kernel_density(daily, "mean_reading", ["segment_value"], points)


def reading_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density, per meter type, of ln(1 + reading) over all readings: the shape that a model has to learn."""
    rows = load_readings(spark, data_dir).where(F.col("meter").isNotNull() & (F.col("meter_reading") > -1))
    return binned_density(rows.select("meter", F.log1p("meter_reading").alias("log1p_reading")), "log1p_reading", ["meter"], points)


def correlation_matrix_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among reading, building attributes and weather, all combined rows.

    Attributes are constant for a building and weather is for a site and hour, so sums over these two suffice.
    """
    by_building = load_readings(spark, data_dir).groupBy("building_id").agg(F.count("*").alias("rows"), column_sums("meter_reading"))
    by_building = join_by_building(by_building, load_buildings(spark, data_dir))
    summed = ["meter_reading", "square_feet", "year_built", "floor_count"]
    hours = site_hours(spark, data_dir, [F.count("*").alias("rows"), *map(column_sums, summed)])
    moments = pair_moments(by_building, summed[1:], summed[:1], "rows")
    across = pair_moments(hours, WEATHER_MEASURES, summed, "rows").where(~(F.col("a").isin(summed) & F.col("b").isin(summed)))
    return correlations(moments.union(across), CORRELATION_BASE_COLUMNS)


def correlation_matrix_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among reading and five weather measures with their 1- to 3-hour lags."""
    hours = site_hours(spark, data_dir, [F.count("*").alias("rows"), column_sums("meter_reading")], CORRELATION_LAG_VARS)
    weather = [c for v in CORRELATION_LAG_VARS for c in (v, *(f"{v}_lag_{k}" for k in range(1, DEFAULT_MAX_LAG + 1)))]
    return correlations(pair_moments(hours, weather, ["meter_reading"], "rows"), ["meter_reading", *weather])
