"""Order-insensitive comparison of Spark rows with DuckDB or pandas rows."""

from __future__ import annotations

import collections
import datetime
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(got, expected, limit: int = 5) -> None:
    g, e = bag(got), bag(expected)
    if g != e:
        only_g = list((g - e).items())[:limit]
        only_e = list((e - g).items())[:limit]
        raise AssertionError(f"rows differ: {sum(g.values())} vs {sum(e.values())}\n"
                             f"only in result: {only_g}\nonly expected: {only_e}")
