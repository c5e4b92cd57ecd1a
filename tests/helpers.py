"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from pathlib import Path

import duckdb

import stockflow.plans

SQL_DIR = Path(stockflow.plans.__file__).parent / "sql"
TABLES = ["salidas", "ingresos", "sheet_rows", "unplanned", "work_orders", "classifiers",
          "assets", "base", "structures", "locations", "subsystems", "systems", "documents"]


def lenient_date_sql(column: str) -> str:
    """DuckDB reading of a day-first or ISO date text, keeping the day."""
    t = f"trim({column})"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}"
            f"( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?') THEN CAST(try_strptime({t}, "
            f"['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN CAST(try_strptime({t}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    # Sorted by nine digits, as the last ones may differ.
    return tuple((x is None, str(type(x)), 0 if x is None else
                  float(f"{x:.9g}") if isinstance(x, float) else x) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-12):
    cols, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise(spark_df.collect())
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12), (g, e)
            else:
                assert a == b, (g, e)
