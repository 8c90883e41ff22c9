"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["train_clicks", "test_clicks", "holdout_scores", "score_lines", "test_labels"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("n", "nan")
        return ("n", float(v))
    if v is None:
        return ("z", "")
    return ("s", str(v))


def _key(row):
    return tuple((t, round(x, 6) if isinstance(x, float) else x) for t, x in row)


def rows_match(spark_rows, duck_rows, rel=1e-6, abs_tol=1e-9):
    """True when both row lists hold the same rows, floats within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"column counts differ at row {i}"
        for (tx, vx), (ty, vy) in zip(x, y):
            if tx != ty:
                return False, f"row {i}: {x} vs {y}"
            if tx == "n":
                if not math.isclose(vx, vy, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i}: {x} vs {y}"
            elif vx != vy:
                return False, f"row {i}: {x} vs {y}"
    return True, ""


def compare(df, sql: str, folder: str):
    """Compare ``df`` with ``sql`` on the tables of ``folder`` by column name."""
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    drows = res.fetchall()
    cols = df.columns
    if [c.lower() for c in cols] != [n.lower() for n in names]:
        return False, f"columns differ: {cols} vs {names}"
    srows = [tuple(r) for r in df.collect()]
    return rows_match(srows, drows)
