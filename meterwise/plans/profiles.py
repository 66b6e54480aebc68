"""Profiling jobs over readings and combined rows: daily means, rankings, cohorts.

Daily means are means of raw rows (never means of means), computed by one
partially aggregated group-by each. Jobs that read only reading and
building columns leave the weather and local-time joins out of their plan;
the rows are the same, since every enrichment join keeps one row per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.config import LARGE_BUILDING_SQFT, SUSPECT_BUILDING
from meterwise.functions.features import floor_count_bin, is_holiday, is_weekend_day, precip_bin
from meterwise.functions.time import is_on_hour
from meterwise.operators.joins import broadcast_if_small, join_by_building, semi_join_buildings
from meterwise.operators.quality import problem_predicate, problem_share as share_of_problems
from meterwise.operators.quality import tag_problems as tag_rows
from meterwise.operators.quantiles import approx_quantiles, exact_quantiles
from meterwise.operators.stats import box_summary
from meterwise.plans.combined import clean_training_rows, site_hours, tagged_training_rows
from meterwise.sources.tables import load_buildings, load_readings


def _dt():
    """UTC date of the reading time, named ``dt``."""
    return F.to_date("timestamp").alias("dt")


def _daily_mean(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(F.avg("meter_reading").alias("mean_reading"))


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean reading and mean log1p reading per UTC date."""
    rows = load_readings(spark, data_dir)
    r = F.col("meter_reading")
    return (
        rows.where(F.col("timestamp").isNotNull())
        .groupBy(_dt())
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(r).alias("mean_reading"),
            F.avg(F.when(r > -1, F.log1p(r))).alias("mean_log1p_reading"),
        )
    )


def daily_mean_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and UTC date, the mean reading over all rows and over clean rows, in one pass."""
    rows = load_readings(spark, data_dir)
    clean = ~problem_predicate()
    return (
        rows.where(F.col("meter").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("meter", _dt())
        .agg(
            F.avg("meter_reading").alias("mean_reading"),
            F.avg(F.when(clean, F.col("meter_reading"))).alias("clean_mean_reading"),
        )
    )


def daily_mean_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean clean reading per site."""
    rows = clean_training_rows(spark, data_dir, with_weather=False, with_local_time=False)
    rows = rows.where(F.col("site_id").isNotNull() & F.col("timestamp").isNotNull())
    return _daily_mean(rows, "site_id", _dt())


def daily_mean_by_meter_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean clean reading per meter type and exact building-use text."""
    rows = clean_training_rows(spark, data_dir, with_weather=False, with_local_time=False)
    rows = rows.where(
        F.col("meter").isNotNull() & F.col("primary_use").isNotNull() & F.col("timestamp").isNotNull()
    )
    return _daily_mean(rows, "meter", "primary_use", _dt())


def daily_mean_by_time_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily (UTC) mean clean reading per local hour, local weekday and local month, in one scan."""
    rows = clean_training_rows(spark, data_dir, with_weather=False)
    segments = F.array(
        *[F.struct(F.lit(s).alias("segment"), F.col(s).alias("segment_value")) for s in ("hour", "dayofweek", "month")]
    )
    long = rows.where(F.col("timestamp").isNotNull()).select(_dt(), "meter_reading", F.explode(segments).alias("s"))
    long = long.where(F.col("s.segment_value").isNotNull())
    return long.groupBy(
        F.col("s.segment").alias("segment"), F.col("s.segment_value").cast("int").alias("segment_value"), "dt"
    ).agg(F.avg("meter_reading").alias("mean_reading"))


def daily_mean_by_day_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean clean reading per local date, split by holiday flag and by weekend flag."""
    rows = clean_training_rows(spark, data_dir, with_weather=False).where(F.col("timestamp_local").isNotNull())
    local_dt = F.to_date("timestamp_local")
    flags = F.array(
        F.struct(F.lit("is_holiday").alias("flag"), is_holiday(local_dt).alias("flag_value")),
        F.struct(F.lit("is_weekend").alias("flag"), is_weekend_day(F.weekday(local_dt)).alias("flag_value")),
    )
    long = rows.select(local_dt.alias("local_dt"), "meter_reading", F.explode(flags).alias("f"))
    return long.groupBy(
        F.col("f.flag").alias("flag"), F.col("f.flag_value").cast("int").alias("flag_value"), "local_dt"
    ).agg(F.avg("meter_reading").alias("mean_reading"))


def daily_mean_by_precip_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean clean reading per precipitation bin; unbinnable values are left out."""
    clean = F.when(F.col("problem_tag") == 0, F.col("meter_reading"))
    sums = [F.count_if(F.col("problem_tag") == 0).alias("clean"), F.count(clean).alias("values"), F.sum(clean).alias("total")]
    hours = site_hours(spark, data_dir, sums).where("clean > 0 and timestamp is not null")
    binned = hours.select(_dt(), precip_bin("precip_depth_1_hr").alias("precip_bin"), "values", "total")
    means = binned.where("precip_bin is not null").groupBy("dt", "precip_bin")
    return means.agg(F.try_divide(F.sum("total"), F.sum("values")).alias("mean_reading"))


def daily_mean_by_floor_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean clean reading per floor-count bin."""
    rows = clean_training_rows(spark, data_dir, with_weather=False, with_local_time=False)
    rows = rows.where(F.col("timestamp").isNotNull())
    return _daily_mean(rows.select(_dt(), floor_count_bin("floor_count").alias("floor_bin"), "meter_reading"), "dt", "floor_bin")


def daily_entity_vs_rest(spark: SparkSession, data_dir: str, building: int = SUSPECT_BUILDING) -> DataFrame:
    """Daily mean steam reading of one building beside that of all other buildings."""
    rows = load_readings(spark, data_dir, meters=["steam"]).where(
        F.col("timestamp").isNotNull() & F.col("meter_reading").isNotNull()
    )
    mine = F.col("building_id") == building
    return rows.groupBy(_dt()).agg(
        F.avg(F.when(mine, F.col("meter_reading"))).alias("suspect_mean"),
        F.avg(F.when(~mine, F.col("meter_reading"))).alias("rest_mean"),
    )


def _ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_steam_buildings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` buildings with the highest mean steam reading, ties to the smaller id."""
    rows = load_readings(spark, data_dir, meters=["steam"]).where(F.col("meter_reading").isNotNull())
    per = rows.groupBy("building_id").agg(
        F.avg("meter_reading").alias("mean_reading"), F.count(F.lit(1)).alias("readings")
    )
    top = _ranked_top(per, [F.desc("mean_reading"), F.asc("building_id")], k)
    return top.select("rank", "building_id", "mean_reading", "readings")


def top_precip_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent precipitation values among clean combined rows."""
    hours = site_hours(spark, data_dir, [F.count_if(F.col("problem_tag") == 0).alias("clean")])
    hours = hours.where("clean > 0 and precip_depth_1_hr is not null")
    per = hours.groupBy("precip_depth_1_hr").agg(F.sum("clean").alias("count"))
    top = _ranked_top(per, [F.desc("count"), F.asc("precip_depth_1_hr")], k)
    return top.select("rank", "precip_depth_1_hr", "count")


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metered building: its uses, its meter types, and its area beside the largest area.

    Meter sets hold at most the four meter types, so the per-building sets
    stay tiny even for a building with a large share of all readings.
    """
    buildings = load_buildings(spark, data_dir)
    meters = load_readings(spark, data_dir).groupBy("building_id").agg(
        F.array_sort(F.collect_set("meter")).alias("meters")
    )
    uses = buildings.groupBy("building_id").agg(
        F.array_sort(F.collect_set("primary_use")).alias("primary_uses"), F.max("square_feet").alias("square_feet")
    )
    largest = buildings.agg(F.max("square_feet")).scalar()
    out = meters.join(broadcast_if_small(uses), "building_id", "left")
    ratio = F.when(largest != 0, F.col("square_feet") / largest)
    return out.select(
        "building_id",
        F.coalesce(F.col("primary_uses"), F.array().cast("array<string>")).alias("primary_uses"),
        "meters",
        "square_feet",
        largest.cast("bigint").alias("max_square_feet"),
        ratio.cast("double").alias("area_ratio"),
    )


def median_comparison(spark: SparkSession, data_dir: str, building: int = SUSPECT_BUILDING) -> DataFrame:
    """Each meter type's median reading beside one building's median and mean on that meter.

    Each reading is tagged with the scopes it belongs to ('all', and
    'suspect' for the building's own rows), so both medians come from one
    exact-quantile pass grouped by (scope, meter), and the mean from the same
    scan.
    """
    rows = load_readings(spark, data_dir).where(F.col("meter").isNotNull() & F.col("meter_reading").isNotNull())
    mine = F.col("building_id") == building
    scopes = F.array(F.lit("all"), F.when(mine, F.lit("suspect")))
    scoped = rows.select(F.explode(scopes).alias("scope"), "meter", "meter_reading").where(F.col("scope").isNotNull())
    med = exact_quantiles(scoped, "meter_reading", [0.5], ["scope", "meter"])
    medians = med.groupBy("meter").agg(
        F.max(F.when(F.col("scope") == "all", F.col("value"))).alias("meter_median"),
        F.max(F.when(F.col("scope") == "suspect", F.col("value"))).alias("suspect_median"),
    )
    mean = rows.where(mine).groupBy("meter").agg(F.avg("meter_reading").alias("suspect_mean"))
    return medians.join(mean, "meter", "left").select("meter", "meter_median", "suspect_median", "suspect_mean")


def semi_join_cohort(spark: SparkSession, data_dir: str, min_sqft: int = LARGE_BUILDING_SQFT) -> DataFrame:
    """Loaded readings of buildings larger than ``min_sqft`` square feet."""
    return semi_join_buildings(
        load_readings(spark, data_dir), load_buildings(spark, data_dir), F.col("square_feet") > min_sqft
    )


def _suspect_site(buildings: DataFrame, building: int):
    return buildings.where(F.col("building_id") == building).agg(F.max("site_id")).scalar()


def site_steam_peers(spark: SparkSession, data_dir: str, building: int = SUSPECT_BUILDING) -> DataFrame:
    """Clean steam readings of the other buildings at the suspect building's site."""
    buildings = load_buildings(spark, data_dir)
    peers = (F.col("site_id") == _suspect_site(buildings, building)) & (F.col("building_id") != building)
    rows = tag_rows(load_readings(spark, data_dir, meters=["steam"])).where(
        F.col("meter_reading").isNotNull() & (F.col("problem_tag") == 0)
    )
    return semi_join_buildings(rows, buildings, peers).select("building_id", "timestamp", "meter_reading")


def cohort_comparison(
    spark: SparkSession, data_dir: str, building: int = SUSPECT_BUILDING, min_sqft: int = LARGE_BUILDING_SQFT
) -> DataFrame:
    """Box statistics of steam readings for the suspect, its site peers and large buildings.

    Cohorts may overlap, so each reading is expanded to the labels of the
    cohorts it belongs to and summarised per label.
    """
    buildings = load_buildings(spark, data_dir)
    site = _suspect_site(buildings, building)
    rows = load_readings(spark, data_dir, meters=["steam"]).where(F.col("meter_reading").isNotNull())
    rows = join_by_building(rows, buildings.select("building_id", "site_id", "square_feet"))
    other = F.col("building_id") != building
    labels = F.array(
        F.when(F.col("building_id") == building, F.lit("suspect")),
        F.when(other & (F.col("site_id") == site), F.lit("site_peers")),
        F.when(other & (F.col("square_feet") > min_sqft), F.lit("large")),
    )
    long = rows.select(F.explode(labels).alias("cohort"), "meter_reading").where(F.col("cohort").isNotNull())
    return box_summary(long, "meter_reading", ["cohort"])


def tag_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded readings with ``problem_tag`` marking meters known to be faulty."""
    return tag_rows(load_readings(spark, data_dir))


def problem_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training readings tagged as faulty, in percent to two places."""
    return share_of_problems(tag_rows(load_readings(spark, data_dir)))


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building meter: rows, between-hour rows, distinct hours, span and missing hours."""
    rows = load_readings(spark, data_dir).where(F.col("timestamp").isNotNull() & F.col("meter").isNotNull())
    on = is_on_hour("timestamp")
    hour_ts = F.when(on, F.col("timestamp"))
    agg = rows.groupBy("building_id", "meter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~on).alias("off_hour_rows"),
        F.count_distinct(hour_ts).alias("hours"),
        F.min(hour_ts).alias("first_hour"),
        F.max(hour_ts).alias("last_hour"),
    )
    span = F.timestamp_diff("HOUR", F.col("first_hour"), F.col("last_hour")) + 1
    return agg.select(
        "building_id",
        "meter",
        "rows",
        "off_hour_rows",
        "hours",
        "first_hour",
        "last_hour",
        F.when(F.col("hours") > 0, span - F.col("hours")).cast("bigint").alias("missing_hours"),
    )


def box_summary_daily_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics, per meter type, of the daily mean reading."""
    rows = load_readings(spark, data_dir).where(
        F.col("meter").isNotNull() & F.col("timestamp").isNotNull() & F.col("meter_reading").isNotNull()
    )
    daily = rows.groupBy("meter", _dt()).agg(F.avg("meter_reading").alias("daily_mean"))
    return box_summary(daily, "daily_mean", ["meter"])


def box_summary_floor_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of building floor area."""
    return box_summary(load_buildings(spark, data_dir), "square_feet")


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of readings per meter, from bounded sketches."""
    rows = load_readings(spark, data_dir).where(F.col("meter").isNotNull())
    return approx_quantiles(rows, "meter_reading", [0.25, 0.5, 0.75, 0.99], ["meter"])


__all__ = [
    "approx_reading_quantiles",
    "box_summary_daily_by_meter",
    "box_summary_floor_area",
    "cohort_comparison",
    "daily_entity_vs_rest",
    "daily_mean",
    "daily_mean_by_day_flag",
    "daily_mean_by_floor_bin",
    "daily_mean_by_meter",
    "daily_mean_by_meter_use",
    "daily_mean_by_precip_bin",
    "daily_mean_by_site",
    "daily_mean_by_time_segment",
    "entity_profile",
    "median_comparison",
    "problem_share",
    "reading_coverage",
    "semi_join_cohort",
    "site_steam_peers",
    "tag_problems",
    "tagged_training_rows",
    "top_precip_values",
    "top_steam_buildings",
]
