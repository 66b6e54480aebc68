"""Column expressions for model features: bins, cyclic encodings, calendar flags.

Each function returns a plain Spark ``Column`` built from JVM expressions, so
it runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwise.config import (
    AGE_REFERENCE_YEAR,
    FIXED_HOLIDAYS,
    FLOATING_HOLIDAYS,
    FLOOR_BINS,
    FLOOR_OTHER_LABEL,
    PRECIP_BINS,
    PRECIP_NULL_LABEL,
)

BinRule = tuple[str, float, float | None]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bin_by_rules(
    c: str | Column,
    rules: Sequence[BinRule],
    null_label: str | None = None,
    other_label: str | None = None,
) -> Column:
    """Label a number by the first matching rule.

    A rule ``(label, lo, hi)`` matches ``x == lo`` when ``lo == hi``, ``x >= lo``
    when ``hi`` is None, and ``lo <= x < hi`` otherwise. Null input gives
    ``null_label``; a value no rule matches gives ``other_label``.
    """
    x = _col(c)
    out = F.when(x.isNull(), F.lit(null_label))
    for label, lo, hi in rules:
        if hi is None:
            cond = x >= F.lit(lo)
        elif lo == hi:
            cond = x == F.lit(lo)
        else:
            cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(other_label))


def precip_bin(c: str | Column = "precip_depth_1_hr", rules: Sequence[BinRule] = PRECIP_BINS) -> Column:
    """Precipitation label; null input is 'unknown' and unmatched values are null."""
    return bin_by_rules(c, rules, null_label=PRECIP_NULL_LABEL, other_label=None)


def floor_count_bin(c: str | Column = "floor_count", rules: Sequence[BinRule] = FLOOR_BINS) -> Column:
    """Floor-count label; zero, negative and null counts are 'none'."""
    return bin_by_rules(c, rules, null_label=FLOOR_OTHER_LABEL, other_label=FLOOR_OTHER_LABEL)


def cyclic_sin(c: str | Column, period: float) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * _col(c) / F.lit(float(period)))


def cyclic_cos(c: str | Column, period: float) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * _col(c) / F.lit(float(period)))


def building_age(c: str | Column = "year_built", reference_year: int = AGE_REFERENCE_YEAR) -> Column:
    """Years since construction, as an integer; null stays null."""
    return (F.lit(reference_year) - _col(c)).cast("int")


def safe_log1p(c: str | Column) -> Column:
    """ln(1 + x), null for x <= -1 or null x."""
    x = _col(c)
    return F.when(x > -1, F.log1p(x))


def safe_ln(c: str | Column) -> Column:
    """ln(x), null for x <= 0 or null x."""
    x = _col(c)
    return F.when(x > 0, F.log(x))


def safe_sqrt(c: str | Column) -> Column:
    """Square root, null for negative or null x."""
    x = _col(c)
    return F.when(x >= 0, F.sqrt(x))


def _is_fixed_holiday(d: Column, fixed: Sequence[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for month, day in fixed:
        cond = cond | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    return cond


def is_holiday(
    d: str | Column,
    fixed: Sequence[tuple[int, int]] = FIXED_HOLIDAYS,
    floating: Sequence[tuple[int, int, int, int]] = FLOATING_HOLIDAYS,
) -> Column:
    """1 when the date (or the date of a timestamp) is a public holiday, else 0.

    The rules are a pure date predicate: fixed dates, their Friday/Monday
    observed days, and nth-weekday holidays given as a weekday falling in a
    day-of-month range. A null date gives 0. No calendar table or join is needed,
    so the flag costs one projection at any scale.
    """
    day = F.to_date(_col(d))
    wd = F.weekday(day)
    observed = ((wd == 4) & _is_fixed_holiday(F.date_add(day, 1), fixed)) | (
        (wd == 0) & _is_fixed_holiday(F.date_sub(day, 1), fixed)
    )
    moving = F.lit(False)
    for month, weekday_, first, last in floating:
        moving = moving | (
            (F.month(day) == month) & (wd == weekday_) & F.dayofmonth(day).between(first, last)
        )
    flag = _is_fixed_holiday(day, fixed) | observed | moving
    return F.coalesce(flag.cast("int"), F.lit(0))


def is_weekend_day(dayofweek: str | Column) -> Column:
    """1 for Saturday or Sunday given Monday = 0 day numbers, 0 otherwise, null for null."""
    w = _col(dayofweek)
    return F.when(w.isNotNull(), (w >= 5).cast("int"))
