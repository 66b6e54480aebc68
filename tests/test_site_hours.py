"""Jobs that weigh weather by readings join site hours, never readings, to it; sums give the same correlations as rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_plans import plan_text

from meterwise.operators.stats import column_sums, correlation_matrix, correlations, pair_moments
from meterwise.plans import combined, profiles


@pytest.fixture(scope="module")
def grouped(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(g % 5) + 1e6, None if g % 3 else float(g), None if rng.random() < 0.1 else float(rng.normal()), 7.0) for g in range(60) for _ in range(g % 4)]
    return spark.createDataFrame(rows, "g int, level double, sparse double, reading double, same double")


def test_sums_of_groups_give_the_correlations_of_rows(grouped):
    columns = ["level", "sparse", "same", "reading"]
    groups = grouped.groupBy("g", *columns[:3]).agg(F.count("*").alias("rows"), column_sums("reading"))
    found = {(r.col_a, r.col_b): (r.n, r.r) for r in correlations(pair_moments(groups, columns[:3], ["reading"], "rows"), columns).collect()}
    plain = {(r.col_a, r.col_b): (r.n, r.r) for r in correlation_matrix(grouped, columns).collect()}
    frame = grouped.toPandas()[columns]
    assert found.keys() == plain.keys() and len(found) == 16
    for (a, b), (n, r) in found.items():
        both = frame[list({a, b})].dropna()
        expected = None if "same" in (a, b) else np.corrcoef(both[a], both[b])[0, 1]
        assert n == plain[a, b][0] == len(both)
        assert (r is None and plain[a, b][1] is None) if expected is None else r == pytest.approx(expected) == pytest.approx(plain[a, b][1])


@pytest.mark.parametrize("job", [combined.site_local_hour_profile, profiles.top_precip_values, profiles.daily_mean_by_precip_bin])
def test_readings_are_summed_before_the_weather_join(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    tree = text[: text.index("(1) Scan")]
    # the left branch leads to the readings: they are summed below the first join, which adds the weather
    assert "HashAggregate" in tree[tree.index("Join") : tree.index("Scan parquet")]
    assert "MapInPandas" not in text and "MapInArrow" not in text
