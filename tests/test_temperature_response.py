"""Fits of daily use against outdoor temperature."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from meterwise.plans.site_checks import fit_response


def days(t, use) -> pd.DataFrame:
    return pd.DataFrame({"building_id": 1, "meter": "steam", "use": np.asarray(use, float), "t": np.asarray(t, float)})


def test_the_response_behind_the_data_is_found(spark):
    t = np.linspace(-10, 30, 200)
    fit = fit_response(spark.createDataFrame(days(t, 5 + 2 * np.maximum(0, 12 - t) + 0.5 * np.maximum(0, t - 12)))).toPandas().iloc[0]
    assert (fit["days"], fit["balance_temperature"]) == (200, 12)
    assert fit[["base_load", "heating_slope", "cooling_slope", "r_squared"]].tolist() == pytest.approx([5, 2, 0.5, 1])


@pytest.mark.parametrize(("t", "use"), [([3], [1]), ([1, 2, 1, 2], [1, 2, 3, 4]), ([1, 5, 9], [7, 7, 7]), ([1.1, 1.2, 1.3], [1, 2, 3])])
def test_days_that_allow_no_fit_give_nulls(spark, t, use):
    fit = fit_response(spark.createDataFrame(days(t, use))).toPandas().iloc[0]
    assert fit["days"] == len(t)
    assert fit["balance_temperature":].isna().all()
