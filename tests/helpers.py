"""Comparison of Spark results with DuckDB results over the same parquet tables."""

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = ["feed_records", "flight_messages", "flight_weather_rows", "weather_grid", "route_requests", "airports",
          "airlines", "aircraft_types", "engine_params", "aircraft_engines", "aircraft_drag", "engine_ratings",
          "route_allowlist"]


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised_rows(rows, columns, digits=6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same(spark_df, con, sql, digits=6):
    expected, cols = duck_rows(con, sql)
    got = spark_rows(spark_df)
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    a, b = normalised_rows(got, cols, digits), normalised_rows(expected, cols, digits)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, bad[:3]
