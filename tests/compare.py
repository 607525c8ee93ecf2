"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "yellow_trip_records",
    "yellow_trip_records_early",
    "green_trip_records",
    "emission_factors",
    "lineitem",
)


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (NULL as None, NaN as NaN) of ``sql`` over the folder's tables."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (1, "nan")
        return (2, round(float(v), 9) + 0.0)
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    return (5, str(v))


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> None:
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows against {len(duck_rows)}"
    a = sorted(spark_rows, key=lambda r: [_norm(v) for v in r])
    b = sorted(duck_rows, key=lambda r: [_norm(v) for v in r])
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                elif math.isnan(u) or math.isnan(v):
                    assert math.isnan(u) and math.isnan(v), (x, y)
                else:
                    assert math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert _norm(u) == _norm(v), (x, y)
