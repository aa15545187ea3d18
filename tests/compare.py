"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    return v


def normalized(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_rows, duck_rows, columns):
    a, b = normalized(spark_rows, columns), normalized(duck_rows, columns)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6), (c, x, y)
            else:
                assert u == v, (c, x, y)
