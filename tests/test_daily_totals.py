"""The stored daily totals under late, repeated and reordered deliveries. All readings are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from meterwise.plans import daily_totals
from meterwise.session import new_table_path

T = dt.datetime
FIRST = [(1, "steam", T(2016, 1, 1, h), float(h), T(2016, 1, 1, h)) for h in range(4)] + [(2, "steam", T(2016, 2, 3, 5), 7.0, T(2016, 2, 3, 5)), (2, None, T(2016, 2, 4), 7.0, T(2016, 2, 4))]
LATE = [(1, "steam", T(2016, 1, 1, 3), 30.0, T(2016, 3, 1)), (1, "steam", T(2016, 3, 1), float("inf"), T(2016, 3, 1)), (1, "steam", None, 1.0, T(2016, 3, 1))]
GONE = [(2, "steam", T(2016, 2, 3, 5), None, T(2016, 3, 2))]


@pytest.fixture
def deliver(spark):
    store = new_table_path(spark, "daily_totals_test")
    schema = "building_id long, meter string, timestamp timestamp_ntz, meter_reading double, received_at timestamp_ntz"

    def run(*deliveries):
        counts = [daily_totals.apply_delivery(spark.createDataFrame(d, schema), store) for d in deliveries]
        return counts, {(r.building_id, str(r.dt)): (r.readings, r.total_reading) for r in daily_totals.stored_totals(spark, store).collect()}

    return run


def test_a_late_delivery_changes_its_own_days_only(spark, deliver):
    assert deliver([]) == ([0], {})
    assert deliver(FIRST) == ([2], {(1, "2016-01-01"): (4, 6.0), (2, "2016-02-03"): (1, 7.0)})
    assert deliver(LATE) == ([2], {(1, "2016-01-01"): (4, 33.0), (2, "2016-02-03"): (1, 7.0)})
    assert deliver(FIRST, GONE) == ([2, 1], {(1, "2016-01-01"): (4, 33.0)})


def test_deliveries_may_come_in_any_order(deliver):
    assert deliver(GONE, LATE, FIRST)[1] == {(1, "2016-01-01"): (4, 33.0)}
