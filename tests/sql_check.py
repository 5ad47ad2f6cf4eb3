"""Compare a Spark result with DuckDB running a SQL statement of the same result over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("trips", "trips_archive", "zones", "empty_deliveries")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except Exception:
            return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _split(row):
    """Exact part (everything but floats) and float part of a normalized row."""
    exact = tuple("<f>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b, rel):
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9 if rel else 0.0) for x, y in zip(a, b))


def assert_same_rows(df, sql: str, data_dir: str, rel: float = float(__import__("os").environ.get("SQL_CHECK_REL", "1e-9"))) -> int:
    """Multiset equality of rows, matching columns by name, doubles within ``rel``."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    order = [d_cols.index(c) for c in s_cols]
    spark_groups: dict = {}
    duck_groups: dict = {}
    for r in s_rows:
        exact, floats = _split(tuple(_norm(v, 17) for v in r))
        spark_groups.setdefault(exact, []).append(floats)
    for r in d_rows:
        exact, floats = _split(tuple(_norm(r[i], 17) for i in order))
        duck_groups.setdefault(exact, []).append(floats)
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows"
    only_duck = [k for k in duck_groups if k not in spark_groups]
    only_spark = [k for k in spark_groups if k not in duck_groups]
    assert not only_duck and not only_spark, (
        f"only in duckdb: {only_duck[:5]}; only in spark: {only_spark[:5]}"
    )
    for key, d_floats in duck_groups.items():
        s_floats = spark_groups[key]
        assert len(s_floats) == len(d_floats), key
        for a, b in zip(sorted(s_floats), sorted(d_floats)):
            assert _close(a, b, rel), (key, a, b)
    return len(s_rows)
