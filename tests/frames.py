"""Helpers to compare result frames as multisets of rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(names: list[str], records: list[tuple], columns: list[str]) -> Counter:
    """Rows of a result given as column names and tuples, reordered to ``columns``."""
    pos = [names.index(c) for c in columns]
    out = Counter()
    for rec in records:
        out[tuple(_norm(rec[i]) for i in pos)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    data = [tuple(_norm(v) for v in r) for r in df.collect()]
    return cols, Counter(data)


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).items())[:limit]
    extra = list((got - expected).items())[:limit]
    return f"missing {sum((expected - got).values())} rows, e.g. {missing}; extra {sum((got - expected).values())}, e.g. {extra}"
