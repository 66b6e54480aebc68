"""Model features, feature bins and outlying readings against plain pandas versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.plans import loading, model_inputs
from meterwise.plans.combined import tagged_training_rows


def test_training_and_test_features_share_one_schema(spark, small_dir):
    test = model_inputs.build_test_features(spark, small_dir)
    roles = {r: model_inputs.select_features(spark, small_dir, r) for r in ("categorical", "categorical_cyclic", "numeric")}
    types = dict(test.dtypes)
    assert all(types[c] == t for df in roles.values() for c, t in df.dtypes if c in types)
    assert [len(set(df.columns) & set(types) - {"building_id"}) for df in roles.values()] == [3, 8, 19]
    with pytest.raises(ValueError):
        model_inputs.select_features(spark, small_dir, "target")


def test_feature_values_of_one_request(spark, small_dir):
    rows = model_inputs.build_test_features(spark, small_dir)
    circle = F.abs(F.col("hour_sin") ** 2 + F.col("hour_cos") ** 2 - 1)
    assert rows.where(circle > 1e-12).count() == 0
    assert rows.where("is_holiday is null or precip_depth_1_hr_bin = ''").count() == 0
    assert rows.count() == loading.load_requests(spark, small_dir).count()


@pytest.mark.parametrize("drop_top", [False, True])
def test_daily_means_by_wind_speed_bin(spark, small_dir, drop_top):
    got = model_inputs.daily_mean_by_feature_bin(spark, small_dir, drop_top).where("feature = 'wind_speed'").collect()
    rows = tagged_training_rows(spark, small_dir, with_local_time=False).select("timestamp", "meter_reading", "problem_tag", "wind_speed").toPandas()
    speed = rows.wind_speed.round(9)
    edges = np.unique(np.quantile(speed.dropna(), np.arange(9) / 8).round(12))
    edges = edges[:-1] if drop_top else edges
    place = np.maximum(np.searchsorted(edges, speed.fillna(-1)) - 1, 0)
    bins = np.where(speed.isna() | (speed > edges[-1]), "none", place.astype(str))
    used = (rows.problem_tag == 0) & rows.timestamp.notna()
    expected = rows[used].groupby([rows[used].timestamp.dt.date, bins[used]]).meter_reading.mean()
    assert {(r.dt, r.bin) for r in got} == set(expected.index)
    assert all(r.mean_reading is None or r.mean_reading == pytest.approx(expected[r.dt, r.bin]) for r in got)


def test_outliers_of_each_meter(spark, small_dir):
    got = model_inputs.meter_reading_outliers(spark, small_dir).toPandas().set_index(["building_id", "meter"]).sort_index()
    rows = loading.dedupe_readings(spark, small_dir).where("meter_reading > 0 and not isnan(meter_reading)")
    rows = rows.join(loading.load_buildings(spark, small_dir).where("square_feet > 0"), "building_id").toPandas()
    rows["x"], rows["dt"] = rows.meter_reading / rows.square_feet, rows.timestamp.dt.date
    level = rows.groupby(["meter", "dt"]).x.transform("median")
    rows["far"] = (rows.x - level).abs()
    rows["outlier"] = rows.x > level + 3 * 1.4826 * rows.groupby(["meter", "dt"]).far.transform("median")
    expected = rows.groupby(["building_id", "meter"]).outlier.agg(["size", "sum"]).sort_index()
    assert got.readings.tolist() == expected["size"].tolist()
    assert got.outliers.tolist() == expected["sum"].tolist()
