"""Compare a job's DataFrame with the rows of its restating SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

TABLE_NAMES = (
    "users", "vehicles", "drivers", "sensors", "stop_locations", "vehicle_assignments",
    "telemetry", "telemetry_legacy", "raw_pings", "waypoints", "daily_summaries",
    "change_requests",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def duckdb_rows(folder: str, sql: str, columns: list[str] | None = None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
        names = columns
    return names, rows


def spark_rows(df, columns: list[str] | None = None):
    cols = columns or df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> int:
    cols = [c for c in df.columns if c not in ignore]
    _, got = spark_rows(df, cols)
    _, want = duckdb_rows(folder, sql, cols)
    g = Counter(tuple(_norm(v) for v in r) for r in got)
    w = Counter(tuple(_norm(v) for v in r) for r in want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; columns {cols}\n"
        f"missing: {missing}\nextra: {extra}"
    )
    return len(got)
