"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((1, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((0, f"{x:020.2f}"))
        else:
            out.append((0, repr(x)))
    return out


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def same_rows(got: list[tuple], want: list[tuple], cols: list[str], tol: float = 1e-3) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if _num(x) and _num(y):
                assert abs(x - y) <= tol, f"{c}: {x} != {y} in\n{ra}\n{rb}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in\n{ra}\n{rb}"


def assert_same(spark_df, duck_con, sql: str, ignore=(), tol: float = 1e-3) -> int:
    cols = [c for c in spark_df.columns if c not in ignore]
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    rel = duck_con.sql(sql)
    missing = [c for c in cols if c not in rel.columns]
    assert not missing, f"oracle lacks columns {missing}"
    want = rel.select(*[f'"{c}"' for c in cols]).fetchall()
    same_rows(got, want, cols, tol)
    return len(got)
