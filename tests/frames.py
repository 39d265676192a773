"""Helpers to compare result tables regardless of row order and float noise."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm_value(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v if not (isinstance(v, float) and math.isnan(v)) else None, digits)
                         if not (v is pd.NA) else None for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_pdf: pd.DataFrame, other_pdf: pd.DataFrame, digits: int = 6) -> None:
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(other_pdf.columns), (cols, list(other_pdf.columns))
    a, b = rows_of(spark_pdf, cols, digits), rows_of(other_pdf, cols, digits)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]


def to_pandas(df) -> pd.DataFrame:
    """Collect a (small) Spark result keeping exact integers (no float conversion of nullable longs)."""
    return pd.DataFrame.from_records([tuple(r) for r in df.collect()], columns=df.columns)
