"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW = ["song_catalog", "listen_log", "trips_legacy", "rides", "covid_daily", "weather_daily",
       "trip_months", "docks", "profile_feed", "score_feed", "stops", "transit_topics",
       "station_ridership", "ridership_curve", "documents"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str, columns: list[str] | None = None):
    """The Spark result and the SQL result hold the same multiset of rows."""
    con = duck(folder)
    rel = con.sql(sql)
    expected = rel.fetchall()
    if columns is None:
        columns = rel.columns
    got = spark_rows(spark_df.select(*columns))
    a, b = normalise(got), normalise(expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected;"
                             f" unexpected {extra}; missing {missing}")
    return len(got)
