"""Frame comparison used by the oracle tests: same rows (as a multiset, or in
order), numbers equal within a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, "", round(float(v), 6)))
        elif v is None:
            out.append((0, "", 0))
        else:
            out.append((2, str(type(v)), v))
    return tuple(out)


def _close(a, b, atol, rtol):
    if a is None or b is None:
        return a is None and b is None
    if a == b:
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, atol, rtol) for x, y in zip(a, b))
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False,
                        atol: float = 1e-9, rtol: float = 1e-9, label: str = "") -> None:
    assert list(got.columns) == list(want.columns), f"{label}: columns {list(got.columns)} != {list(want.columns)}"
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    bad = [(i, a, b) for i, (a, b) in enumerate(zip(g, w))
           if not all(_close(x, y, atol, rtol) for x, y in zip(a, b))]
    assert not bad, f"{label}: {len(bad)} mismatching rows, first: {bad[:3]}"
