"""Laws the jobs must satisfy on the test tables, and checks of jobs without exact SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import same_rows

from meterwise.catalog import JOBS
from meterwise.operators.quantiles import exact_quantiles, narrow_to_ranks, value_counts, values_at_ranks
from meterwise.plans import features, loading, profiles, weather
from meterwise.sources.tables import load_readings, read_raw


def test_lag_law(spark, small_dir):
    lagged = weather.filled_weather_lags(spark, small_dir)
    base = lagged.select("site_id", F.col("timestamp").alias("t0"), F.col("air_temperature").alias("v0"))
    joined = lagged.join(base, (lagged.site_id == base.site_id) & (base.t0 == lagged.timestamp - F.expr("INTERVAL 2 HOURS")))
    bad = joined.where(~F.col("air_temperature_lag_2").eqNullSafe(F.col("v0"))).count()
    assert bad == 0


def test_sin_cos_unit_circle(spark, small_dir):
    feats = weather.weather_features(spark, small_dir).where(F.col("wind_direction_sin").isNotNull())
    worst = feats.agg(F.max(F.abs(F.col("wind_direction_sin") ** 2 + F.col("wind_direction_cos") ** 2 - 1))).first()[0]
    assert worst < 1e-12


def test_histogram_counts_sum_to_values(spark, small_dir):
    h = features.histogram(spark, small_dir)
    from meterwise.plans.combined import clean_training_rows

    n = clean_training_rows(spark, small_dir, with_local_time=False).where(F.col("air_temperature").isNotNull()).count()
    assert h.agg(F.sum("count")).first()[0] == n


def test_mahalanobis_fitted_rows_sum(spark, small_dir):
    scored = weather.mahalanobis_weather(spark, small_dir).where(
        (F.col("dataset") == "train") & F.col("mahalanobis_sq").isNotNull()
    )
    n = scored.count()
    assert scored.agg(F.sum("mahalanobis_sq")).first()[0] == pytest.approx(2 * (n - 1), rel=1e-9)


def test_offsets_align_peaks_to_two_pm(spark, small_dir):
    prof = weather.hourly_temperature_profile(spark, small_dir).where(F.col("clock") == "local")
    tops = prof.groupBy("site_id").agg(F.max_by("hour", "mean_air_temperature").alias("h")).collect()
    assert tops and all(r.h == 14 for r in tops)


def test_split_is_disjoint_and_complete(spark, small_dir):
    s = {r.split: r for r in JOBS["split_summary"](spark, small_dir).collect()}
    assert s["train"].last_timestamp < s["train"].cutoff <= s["holdout"].first_timestamp
    from meterwise.plans.combined import clean_training_rows

    clean = clean_training_rows(spark, small_dir).where(F.col("timestamp").isNotNull()).count()
    assert s["train"].rows + s["holdout"].rows == clean


@pytest.mark.parametrize("name", ["daily_mean_by_meter", "fill_weather", "box_summary_daily_by_meter", "median_comparison"])
def test_results_survive_repartitioning(spark, small_dir, name):
    a = JOBS[name](spark, small_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        b = JOBS[name](spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert same_rows(a, b)


def _rank_ok(values: list[float], q: float, v: float, tol: float = 0.01) -> bool:
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= (q - tol) * n and above >= (1 - q - tol) * n


def test_approx_reading_quantiles_within_rank_error(spark, small_dir):
    rows = load_readings(spark, small_dir).where(F.col("meter").isNotNull() & F.col("meter_reading").isNotNull())
    by_meter: dict[str, list[float]] = {}
    for r in rows.select("meter", "meter_reading").collect():
        by_meter.setdefault(r.meter, []).append(r.meter_reading)
    got = profiles.approx_reading_quantiles(spark, small_dir).collect()
    assert len(got) == 4 * len(by_meter)
    for r in got:
        assert _rank_ok(by_meter[r.meter], r.fraction, r.value)


def test_approx_edges_within_rank_error(spark, small_dir):
    got = features.approx_quantile_bin_edges(spark, small_dir).collect()
    feats = {r.feature for r in got}
    assert {"square_feet", "air_temperature", "wind_speed"} <= feats
    from meterwise.plans.combined import combined_training_rows

    rows = combined_training_rows(spark, small_dir, with_local_time=False).select("air_temperature").collect()
    values = [r[0] for r in rows if r[0] is not None]
    for r in got:
        if r.feature == "air_temperature":
            assert _rank_ok(values, r.fraction, r.edge)
    edges = sorted((r.fraction, r.edge) for r in got if r.feature == "air_temperature")
    assert all(a[1] <= b[1] for a, b in zip(edges, edges[1:]))


def test_sample_is_reproducible_and_drawn_from_input(spark, small_dir):
    a = loading.sample_readings(spark, small_dir).collect()
    b = loading.sample_readings(spark, small_dir).collect()
    assert len(a) == 1000 and sorted(map(str, a)) == sorted(map(str, b))  # as text, since NaN differs from itself
    raw = read_raw(spark, small_dir, "meter_readings")
    sample = spark.createDataFrame(a, raw.schema)
    assert sample.exceptAll(raw).count() == 0


def test_feature_roles(spark, small_dir):
    roles = {r.column_name: r.role for r in features.feature_roles(spark, small_dir).collect()}
    assert roles["building_id"] == "categorical" and roles["meter"] == "categorical"
    assert roles["timestamp"] is None and roles["meter_reading"] is None
    assert roles["precip_depth_1_hr"] is None and roles["hour_offset"] is None
    assert roles["air_temperature_lag_2"] == "numeric" and roles["hour"] == "categorical"


def test_build_features_roles_split(spark, small_dir):
    from meterwise.operators.features import feature_roles

    out = features.build_features(spark, small_dir)
    assert len(out.columns) == 31
    counts: dict[str | None, int] = {}
    for _, _, role in feature_roles(out.schema):
        counts[role] = counts.get(role, 0) + 1
    assert counts == {"categorical": 4, "categorical_cyclic": 8, "numeric": 19}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    qs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.fraction: r.value for r in exact_quantiles(df, "v", qs, buckets=4, most=5).collect()}
    want = np.quantile(np.array(values, dtype=float), qs)
    for q, w in zip(qs, want):
        assert math.isclose(got[q], w, rel_tol=1e-12, abs_tol=1e-12)


def test_no_task_sorts_more_values_than_allowed(spark):
    df = spark.range(5000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7 % 5000).cast("double").alias("v"))
    ranks = spark.createDataFrame([(0, 0), (0, 1234), (1, 2499)], "g long, _rank long")
    counts, found = narrow_to_ranks(value_counts(df, "v", ["g"]), "v", ranks, ["g"], buckets=4, most=50)
    assert counts.groupBy("g", "_range").count().agg(F.max("count")).first()[0] <= 50
    assert found.count() == 3
    got = values_at_ranks(value_counts(df, "v", ["g"]), "v", ranks, ["g"], buckets=4, most=50).collect()
    values = {g: sorted(r.v for r in df.where(F.col("g") == g).collect()) for g in (0, 1)}
    assert len(got) == 3 and all(r.v == values[r.g][r._rank] for r in got)
