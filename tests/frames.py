"""Comparing result tables from Spark and from reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT:
        return ""
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "shape") and getattr(v, "ndim", 0) > 0):
        return str([_cell(x) for x in list(v)])
    if isinstance(v, float):
        if math.isnan(v):
            return ""
        if v == int(v) and abs(v) < 2**53:
            return str(int(v))
        return f"{v:.9g}"
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return ""
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if v is pd.NaT or (not isinstance(v, (list, tuple, dict)) and pd.isna(v)):
        return ""
    if isinstance(v, (bool,)):
        return str(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    return str(v)


def canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows)


def diff(left: pd.DataFrame, right: pd.DataFrame, columns: list[str], show: int = 5) -> str | None:
    """None when both hold the same multiset of rows, else a short report."""
    a, b = canonical(left, columns), canonical(right, columns)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"rows {len(a)} vs {len(b)}; only left {only_a}; only right {only_b}"
