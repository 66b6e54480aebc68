"""Every job with a reference SQL statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest
from compare import compare

from meterwise.catalog import JOBS
from meterwise.plans.reference_sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


def test_every_statement_names_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    assert compare(JOBS[name](spark, small_dir), small_dir, REFERENCE_SQL[name]) == []


@pytest.mark.parametrize("name", NAMES)
def test_dirty_tables(spark, odd_dir, name):
    assert compare(JOBS[name](spark, odd_dir), odd_dir, REFERENCE_SQL[name]) == []
