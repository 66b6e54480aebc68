"""Column expressions that decode stored codes and clean stored values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwise.config import METER_LABELS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_meter(c: str | Column, labels: Sequence[str] = METER_LABELS) -> Column:
    """Meter code to its label; null, negative or unknown codes give null.

    Filters on the label are not pushed into the scan; to skip data, filter
    the raw code first (see :func:`meter_codes`).
    """
    c = _col(c)
    out = None
    for code, label in enumerate(labels):
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out


def nan_to_null(c: str | Column) -> Column:
    """Double value with NaN turned into SQL null, so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def meter_codes(names: Sequence[str], labels: Sequence[str] = METER_LABELS) -> list[int]:
    """Stored codes of the given meter labels."""
    unknown = [n for n in names if n not in labels]
    if unknown:
        raise ValueError(f"unknown meter types: {unknown}")
    return [labels.index(n) for n in names]


def encode_meter(c: str | Column, labels: Sequence[str] = METER_LABELS) -> Column:
    """Meter label back to its code; unknown labels give null."""
    c = _col(c)
    out = None
    for code, label in enumerate(labels):
        out = (F.when(c == label, F.lit(code)) if out is None else out.when(c == label, F.lit(code)))
    return out
