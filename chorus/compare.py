"""Order-insensitive comparison of two query results, for checking a job against a statement of
its result computed elsewhere (small outputs only: both sides are brought to the driver)."""

from __future__ import annotations

import datetime as _dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        # Naive values are UTC wall-clock times; a date and the midnight starting it compare equal.
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(v, _dt.date):
        return f"{v.isoformat()}T00:00:00.000000"
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    return v


def normalised_rows(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = [tuple(_norm(None if (not isinstance(x, (list, dict, str)) and pd.isna(x)) else x, digits) for x in row)
            for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(left: pd.DataFrame, right: pd.DataFrame, digits: int = 9) -> str | None:
    """None when both frames hold the same rows (any order), else a short description."""
    if list(left.columns) != list(right.columns):
        return f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    a, b = normalised_rows(left, digits), normalised_rows(right, digits)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row: {x} vs {y}"
    return None
