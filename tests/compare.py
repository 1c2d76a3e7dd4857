"""Multiset comparison of query results with a tolerance for doubles."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ("moments", "moment_scores", "reference_points", "model_metrics")


def duck_rows(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(statement)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone().replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return _norm(float(v))
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows_, limit: int = 5) -> None:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows_)
    if a != b:
        only_a = list((a - b).elements())[:limit]
        only_b = list((b - a).elements())[:limit]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_a}; only in SQL: {only_b}"
        )
