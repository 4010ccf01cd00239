"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records: list[tuple], digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_rel_rows, duck_cols, digits: int = 9, check_columns=True):
    """Compare as multisets; floats agree to ``digits`` significant digits."""
    if check_columns:
        assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols], \
            (spark_df.columns, duck_cols)
    left = rows_of([tuple(r) for r in spark_df.collect()], digits)
    right = rows_of([tuple(r) for r in duck_rel_rows], digits)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"


def assert_matches_sql(spark_df, con, sql: str, digits: int = 9):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert_same_rows(spark_df, cur.fetchall(), cols, digits)
