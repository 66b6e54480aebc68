"""How much each model feature helps to forecast readings.

A random forest learns ln(1 + reading) from the features of the train split. A feature matters as far as the forest's
error on the holdout split grows when the feature's values are swapped between rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.operators.features import feature_roles
from meterwise.operators.joins import BROADCAST_MAX_ROWS, has_at_most, salted_join
from meterwise.plans.forecasting import fit_forecaster, has_log
from meterwise.plans.model_inputs import MODEL_FEATURES, add_model_features
from meterwise.plans.splits import holdout_rows, train_rows
from meterwise.sources.sinks import write_table

#: Stands for a missing value; it lies below all feature values, so a tree can part such rows from the others.
MISSING = -10_000.0
#: Rows in a file that the forest learns from. It keeps some hundred bytes of each row in memory, while repetitive rows
#: take few in a file, so a file of the usual size would make a very large task.
FILE_ROWS = 40_000


def encode_levels(train: DataFrame, tables: Sequence[DataFrame], column: str, target: str) -> list[DataFrame]:
    """The tables with each value of a categorical column replaced by the mean target of its train rows.

    Nulls are a value of their own. Values that ``train`` lacks become null.
    """
    value = F.coalesce(F.col(column).cast("string"), F.lit(""))
    levels = write_table(train.groupBy(value.alias("_value")).agg(F.avg(target).alias("_level")), f"levels_{column}")
    small = has_at_most(levels, BROADCAST_MAX_ROWS)
    out = []
    for table in tables:
        rows = table.withColumn("_value", value)
        joined = rows.join(F.broadcast(levels), "_value", "left") if small else salted_join(rows, levels, "_value")
        out.append(joined.withColumn(column, F.col("_level")).select(*table.columns))
    return out


def permutation_importance(model: Model, rows: DataFrame, names: Sequence[str], group: int = 10_000) -> DataFrame:
    """Root mean square error of a model on rows (x array<double>, y double), as they are and with one feature swapped.

    Rows are dealt at random into groups of about ``group`` rows, and each takes the swapped value from the next row of
    its group. Every row is scored once for each feature, and only sums leave a task. Returns feature, rows, error,
    swapped_error and importance, their difference; no rows give no result.
    """
    groups = 1 + rows.count() // group
    row = F.struct("x", "y")
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64(row, F.lit(1)), F.lit(groups))).withColumn("_order", F.xxhash64(row, F.lit(2)))
    order = Window.partitionBy("_group").orderBy("_order", "y")
    first = F.first("x").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    dealt = dealt.withColumn("_other", F.coalesce(F.lead("x").over(order), first))
    # number -1 leaves the row as it is
    each = dealt.select("x", "y", "_other", F.explode(F.sequence(F.lit(-1), F.lit(len(names) - 1))).alias("_k"))
    swapped = F.transform("x", lambda v, i: F.when(i == F.col("_k"), F.get("_other", i)).otherwise(v))
    scored = model.transform(each.select("_k", "y", array_to_vector(swapped).alias("features")))
    miss = F.col("prediction") - F.col("y")
    errors = scored.groupBy("_k").agg(F.count("*").alias("rows"), F.sqrt(F.avg(miss * miss)).alias("swapped_error"))
    errors = errors.withColumn("error", F.max(F.when(F.col("_k") == -1, F.col("swapped_error"))).over(Window.partitionBy()))  # a row per feature
    feature = F.get(F.array(*map(F.lit, names)), F.col("_k")).alias("feature")
    found = errors.where("_k >= 0")
    return found.select(feature, "rows", "error", "swapped_error", (F.col("swapped_error") - F.col("error")).alias("importance"))


def feature_importance(spark: SparkSession, data_dir: str, trees: int = 20, depth: int = 8) -> DataFrame:
    """How much worse readings of the holdout split are forecast when one feature's values are swapped between rows.

    ``importance`` is the growth of the root mean square error of ln(1 + reading); about 0 or less means that the
    feature can go. Features that say the same, such as a measure and its lags, share their importance.
    """
    train, holdout = (
        add_model_features(rows(spark, data_dir).where(has_log())).select("meter", "meter_reading", *MODEL_FEATURES, F.log1p("meter_reading").alias("y"))
        for rows in (train_rows, holdout_rows)
    )
    train, holdout = write_table(train, "importance_train"), write_table(holdout, "importance_holdout")
    if train.isEmpty():
        return spark.createDataFrame([], "feature string, rows long, error double, swapped_error double, importance double")
    names = ["meter", *MODEL_FEATURES]
    levels = fit_forecaster(train)  # a building has a level for each of its meters
    tables = [levels.predict(t).withColumn("building_id", F.log1p("prediction")).drop("prediction") for t in (train, holdout)]
    categories = [c for _, c, role in feature_roles(train.select(*names).schema) if role == "categorical" and c != "building_id"]
    for c in categories:
        tables = encode_levels(train, tables, c, "y")
    x = F.array(*[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING)) for c in names]).alias("x")
    train, holdout = (write_table(t.select(x, "y"), "importance_rows", rows_per_file=FILE_ROWS) for t in tables)
    forest = RandomForestRegressor(labelCol="y", numTrees=trees, maxDepth=depth, subsamplingRate=0.5, seed=1)
    model = forest.fit(train.select(array_to_vector("x").alias("features"), "y"))
    return permutation_importance(model, holdout, names)
