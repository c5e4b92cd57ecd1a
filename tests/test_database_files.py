"""Ledgers in SQLite files: every line once, whatever the ranges."""

from __future__ import annotations

import sqlite3

import pytest

from stockflow.plans.imports import office_ledgers
from stockflow.schemas import ISSUES
from stockflow.sources.database_files import scan_database_files


def _file(rows, columns=ISSUES.columns) -> bytes:
    database = sqlite3.connect(":memory:")
    database.execute(f"CREATE TABLE salidas (id INTEGER, {', '.join(c for c in columns if c != 'id')})")
    database.executemany(f"INSERT INTO salidas VALUES ({', '.join('?' * len(columns))})", rows)
    database.commit()
    return database.serialize()


@pytest.mark.parametrize("rows_per_range", [1, 3, 7, 1000])
def test_every_line_once(spark, rows_per_range):
    blank = [None] * (len(ISSUES.columns) - 3)
    # Keys with a wide gap, repeated, negative and missing ones.
    keys = [*range(1, 20), 7, 7, 7, 500_000_000, 500_000_001, -4, None, None]
    rows = [(k, f"sé {i}", "" if i % 2 else None, *blank) for i, k in enumerate(keys)]
    files = spark.createDataFrame(
        [("a", _file(rows)), ("b", _file(rows[:1])), ("empty", _file([])), ("broken", b"no database"),
         ("null", None), ("narrow", _file([(1, "x")], ("id", "sistema")))], "path string, content binary")
    found = scan_database_files(files, ISSUES, rows_per_range).collect()
    lines = sorted((tuple(r[2:]) for r in found if r.path == "a"), key=repr)
    assert lines == sorted(rows, key=repr)
    assert [tuple(r[2:]) for r in found if r.path == "b"] == rows[:1]
    failed = {r.path: r.error for r in found if r.error}
    assert set(failed) == {"broken", "null", "narrow"}
    assert len(found) == len(rows) + 1 + len(failed)


@pytest.mark.parametrize("bytes_per_task", [5000, 1 << 20])
def test_large_files_are_shared_out(spark, bytes_per_task):
    rows = [(k, f"s{k}", *[None] * (len(ISSUES.columns) - 2)) for k in range(1000)]
    files = spark.createDataFrame([("a", _file(rows)), ("broken", b"no database" * 1000)], "path string, content binary")
    found = scan_database_files(files, ISSUES, 30, bytes_per_task)
    # Python gets each content once, and no content waits in Spark for its ranges.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    lines = found.collect()
    assert sorted(tuple(r[2:]) for r in lines if r.path == "a") == rows
    assert [r.error is not None for r in lines if r.path == "broken"] == [True]


def test_office_ledgers(spark, sf001):
    files = spark.read.parquet(f"{sf001}/ledger_databases.parquet").collect()
    expected = []
    for file in files:
        database = sqlite3.connect(":memory:")
        database.deserialize(bytes(file.content))
        expected += [(file.path, None, *r) for r in database.execute("SELECT * FROM salidas")]
    assert expected
    assert sorted(map(tuple, office_ledgers(spark, sf001).collect()), key=repr) == sorted(expected, key=repr)
