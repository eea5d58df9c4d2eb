"""Helpers shared by the tests: DuckDB views over a data folder and a
multiset comparison of two results with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("sensor_registry", "sensor_messages", "kafka_records", "meter_readings", "zone_readings",
          "climate_readings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(folder).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def row_multiset(rows: list[tuple], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in rec) for rec in rows)


def _close(got: list[tuple], want: list[tuple]) -> bool:
    """Row lists equal up to a relative tolerance on doubles (summation order
    can move a value across a rounding edge)."""
    if len(got) != len(want):
        return False

    def key(row):
        # Exact parts first (text, whole numbers such as window starts), so
        # rows pair up by their keys; other doubles only break remaining ties.
        exact, loose = [], []
        for v in row:
            if isinstance(v, float) and math.isfinite(v) and v != round(v):
                loose.append(round(v, 2))
            else:
                exact.append(str(_norm(v, 6)))
        return tuple(exact), tuple(loose)

    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float) and math.isfinite(x) and math.isfinite(y):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif _norm(x, 6) != _norm(y, 6):
                return False
    return True


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], digits: int = 6) -> None:
    """The Spark result and the reference rows hold the same multiset of rows.

    Columns are matched by name (case-insensitive); doubles are compared after
    rounding to ``digits`` places; NaN equals NaN; null equals only null.
    """
    names, rows = expected
    position = {c.lower(): i for i, c in enumerate(names)}
    missing = [c for c in spark_df.columns if c.lower() not in position]
    assert not missing, f"columns missing from the reference result: {missing}"
    order = [position[c.lower()] for c in spark_df.columns]
    want_rows = [tuple(r[i] for i in order) for r in rows]
    got_rows = [tuple(r) for r in spark_df.collect()]
    want = row_multiset(want_rows, digits)
    got = row_multiset(got_rows, digits)
    if got != want and not _close(got_rows, want_rows):
        extra = list((got - want).items())[:5]
        lost = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; unexpected: {extra}; missing: {lost}"
        )
