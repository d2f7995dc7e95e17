"""Row comparison helpers for tests."""

from __future__ import annotations

import decimal
import math


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(got, want, places: int = 6) -> None:
    g, w = normalized(got, places), normalized(want, places)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} rows against {len(w)}; only here: {sorted(gs - ws, key=_key)[:5]}; "
            f"only expected: {sorted(ws - gs, key=_key)[:5]}")
