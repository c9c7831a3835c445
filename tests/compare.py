"""Comparing result rows from Spark and DuckDB as multisets, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def normalized(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(got, want, ordered=False, rel=1e-9):
    """Assert two row lists are equal as multisets (or sequences when ``ordered``)."""
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"row counts differ: {len(g)} != {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"row {i}: widths differ {a} {b}"
        for x, y in zip(a, b):
            assert _close(x, y, rel), f"row {i} differs: {a} != {b}"
