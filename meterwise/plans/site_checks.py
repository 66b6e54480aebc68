"""Jobs that compare buildings with each other and with themselves: site outages, wasteful buildings, the effect of weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.config import PRECIP_SORTED_BINS
from meterwise.functions.features import bin_by_rules
from meterwise.operators.joins import broadcast_if_small, join_by_building
from meterwise.operators.quantiles import exact_quantiles
from meterwise.plans.combined import clean_training_rows
from meterwise.plans.loading import deduplicated_readings
from meterwise.plans.weather import fill_weather
from meterwise.sources.sinks import checkpointed, write_table
from meterwise.sources.tables import load_buildings, load_readings


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC day, how many buildings only report zeros, and whether these are more than half.

    ``outage_days`` is the length of the unbroken run of outage days that holds the day, 0 on other days. The loaded
    readings without those of outage days are written as a table of their own, to train on.
    """
    sites = load_buildings(spark, data_dir).select("building_id", "site_id", F.lit(True).alias("known"))
    rows = deduplicated_readings(spark, data_dir).where(F.abs("meter_reading") < float("inf"))
    days = rows.groupBy("building_id", F.to_date("timestamp").alias("dt")).agg((F.max(F.abs("meter_reading")) == 0).cast("long").alias("silent"))
    found = join_by_building(days, sites).where("known").groupBy("site_id", "dt")
    found = found.agg(F.count("*").alias("metered_buildings"), F.sum("silent").alias("silent_buildings"))
    found = found.withColumn("is_outage", (2 * F.col("silent_buildings") > F.col("metered_buildings")).cast("int"))
    # consecutive outage days share the date that their rank leads back to; a site has as many rows as the calendar
    rank = F.row_number().over(Window.partitionBy("site_id", "is_outage").orderBy("dt"))
    run = Window.partitionBy("site_id", "is_outage", "start")
    length = F.when(F.col("is_outage") == 1, F.count("*").over(run)).otherwise(0).alias("outage_days")
    found = checkpointed(found.withColumn("start", F.date_sub("dt", rank)).select("site_id", "dt", "metered_buildings", "silent_buildings", "is_outage", length))

    outages = found.where("is_outage = 1").select("site_id", F.col("dt").alias("day"))
    readings = load_readings(spark, data_dir)
    placed = join_by_building(readings, sites)
    same = placed["site_id"].eqNullSafe(outages["site_id"]) & (F.to_date("timestamp") == F.col("day")) & F.col("known")
    write_table(placed.join(broadcast_if_small(outages), same, "left_anti").select(*readings.columns), "readings_without_outages")
    return found


def energy_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building meter's use per hour and square foot beside that of buildings of the same use, largest first.

    Readings are summed by clock hour, so meters that log more often compare fairly. Uses that differ in case or in
    spaces at the ends are one.
    """
    rows = deduplicated_readings(spark, data_dir).where(F.abs("meter_reading") < float("inf"))
    hours = rows.groupBy("building_id", "meter", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.sum("meter_reading").alias("use"))
    meters = join_by_building(hours.groupBy("building_id", "meter").agg(F.avg("use").alias("hourly_use")), load_buildings(spark, data_dir))
    meters = meters.where("square_feet > 0 and primary_use is not null")
    intensity = F.round(F.col("hourly_use") / F.col("square_feet"), 12).alias("intensity")
    peers = ["use_group", "meter"]
    meters = checkpointed(meters.select("building_id", "meter", F.trim(F.lower("primary_use")).alias("use_group"), intensity))
    medians = exact_quantiles(meters, "intensity", [0.5], by=peers).select(*peers, F.col("n").alias("peers"), F.col("value").alias("peer_median"))
    rank = F.rank().over(Window.partitionBy(*peers).orderBy(F.desc("intensity"))).cast("long").alias("use_rank")
    ranked = meters.select("*", rank).join(broadcast_if_small(medians), peers)
    return ranked.select("building_id", "meter", "use_group", "intensity", "peers", "peer_median", "use_rank")


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean reading per meter type and precipitation, beside what the same building meters read in dry hours.

    The dry level of a reading is the mean of its building meter over the dry hours of the same local month; readings
    without one are left out. Readings are summed by building meter, month and bin first.
    """
    rows = clean_training_rows(spark, data_dir).where("meter is not null and month is not null and abs(meter_reading) < double('infinity')")
    rain = bin_by_rules("precip_depth_1_hr", PRECIP_SORTED_BINS, null_label="none", other_label="none").alias("precip_bin")
    sums = rows.groupBy("building_id", "meter", "month", rain).agg(F.count("*").alias("n"), F.sum("meter_reading").alias("total"))
    same = Window.partitionBy("building_id", "meter", "month")  # a row for each bin
    dry = F.max(F.when(F.col("precip_bin") == "00 mm", F.col("total") / F.col("n"))).over(same)
    found = sums.withColumn("dry", dry).where("dry is not null").groupBy("meter", "precip_bin").agg(
        F.sum("n").alias("readings"),
        (F.sum("total") / F.sum("n")).alias("mean_reading"),
        (F.sum(F.col("dry") * F.col("n")) / F.sum("n")).alias("dry_mean_reading"),
    )
    return found.withColumn("relative_use", F.try_divide("mean_reading", "dry_mean_reading"))


def fit_response(days: DataFrame) -> DataFrame:
    """The temperature response of each building meter, from a row with ``use`` and ``t`` for each of its days.

    Every whole degree with at least a tenth of the days on either side is tried as the balance temperature. The lowest
    of those that fit best counts. The fit is null with fewer than three temperatures, without such a degree, or where
    the use never changes.
    """
    keys = ["building_id", "meter"]
    meter = Window.partitionBy(*keys)
    rows = days.withColumns({"low": F.min("t").over(meter), "high": F.max("t").over(meter)})
    rows = rows.withColumn("b", F.explode(F.sequence(F.floor("low"), F.ceil("high"))))
    rows = rows.withColumns({"h": F.greatest(F.lit(0.0), F.col("b") - F.col("t")), "c": F.greatest(F.lit(0.0), F.col("t") - F.col("b"))})
    moments = {"hh": F.var_pop("h"), "cc": F.var_pop("c"), "hc": F.covar_pop("h", "c"), "hu": F.covar_pop("h", "use"), "cu": F.covar_pop("c", "use")}
    between = F.count_if((F.col("t") > F.col("low")) & (F.col("t") < F.col("high"))) > 0
    sides = F.least(F.count_if(F.col("t") < F.col("b")), F.count_if(F.col("t") > F.col("b")))
    fits = rows.groupBy(*keys, "b").agg(
        F.count("*").alias("days"),
        (between & (10 * sides >= F.count("*")) & (F.min("use") < F.max("use"))).alias("usable"),
        *(F.avg(x).alias(f"mean_{x}") for x in ("h", "c", "use")),
        *(v.alias(k) for k, v in (moments | {"uu": F.var_pop("use")}).items()),
    )
    # least squares with two columns and an intercept
    fits = fits.selectExpr("*", "if(usable, hh * cc - hc * hc, NULL) AS det")
    fits = fits.selectExpr("*", "try_divide(hu * cc - cu * hc, det) AS heating_slope", "try_divide(cu * hh - hu * hc, det) AS cooling_slope")
    fits = fits.selectExpr("*", "mean_use - heating_slope * mean_h - cooling_slope * mean_c AS base_load", "try_divide(heating_slope * hu + cooling_slope * cu, uu) AS r_squared")
    fits = fits.withColumn("good", F.col("r_squared") >= F.max("r_squared").over(meter) - 1e-6)
    names = ["base_load", "heating_slope", "cooling_slope", "r_squared"]
    best = F.min(F.when(F.col("good"), F.struct(F.col("b").cast("int").alias("balance_temperature"), *names))).alias("fit")
    found = fits.groupBy(*keys).agg(F.max("days").alias("days"), best)
    return found.select(*keys, "days", "fit.balance_temperature", *(f"fit.{c}" for c in names))


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each building meter's daily use answers to outdoor temperature: base load, balance temperature and slopes.

    Below the balance temperature use grows by ``heating_slope`` a degree, above it by ``cooling_slope``. Readings and
    temperatures are averaged by UTC day first, so a fit takes a row for each day of the calendar.
    """
    rows = deduplicated_readings(spark, data_dir).where(F.abs("meter_reading") < float("inf"))
    use = rows.groupBy("building_id", "meter", F.to_date("timestamp").alias("dt")).agg(F.round(F.avg("meter_reading"), 9).alias("use"))
    t = F.round(F.avg("air_temperature"), 9).alias("t")
    weather = fill_weather(spark, data_dir).groupBy("site_id", F.to_date("timestamp").alias("dt")).agg(t).where("t is not null")
    placed = join_by_building(use, load_buildings(spark, data_dir).select("building_id", "site_id"))
    days = placed.join(broadcast_if_small(weather), ["site_id", "dt"])
    return fit_response(days.select("building_id", "meter", "use", "t"))
