"""Ledger storage, ordered fallbacks, grid filters and report sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockflow.operators.filters import filter_columns
from stockflow.schemas import ISSUES
from stockflow.sources.fallback import scan_with_fallback
from stockflow.sources.ledger_store import append_ledger, ensure_ledger, max_id, read_ledger


def _issue_rows(spark, rows):
    # Invented issue lines: (id, fecha_salida, codigo, cantidad).
    full = []
    for i, fecha, codigo, cantidad in rows:
        values = {c: None for c in ISSUES.columns}
        values.update(id=i, fecha_salida=fecha, codigo=codigo, cantidad=cantidad)
        full.append(tuple(values[c] for c in ISSUES.columns))
    return spark.createDataFrame(full, ISSUES.text_schema())


def test_ensure_and_append_ledger(spark, scratch):
    path = os.path.join(scratch, "salidas")
    ensure_ledger(spark, path, ISSUES)
    ensure_ledger(spark, path, ISSUES)
    assert read_ledger(spark, path, ISSUES).count() == 0
    rows = _issue_rows(spark, [(1, "05/03/2024", "A", "1"), (2, "nan", "B", "2"),
                               (3, "2025-01-02 00:00:00", "C", "3")])
    append_ledger(rows, path, ISSUES)
    append_ledger(rows, path, ISSUES)
    stored = read_ledger(spark, path, ISSUES)
    assert stored.count() == 6 and max_id(stored) == 3
    years = {r.anio for r in spark.read.parquet(path).select("anio").distinct().collect()}
    assert years == {2024, 2025, None}
    # The year partition prunes a year filter down to its folder.
    plan = spark.read.parquet(path).where(F.col("anio") == 2024)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_fallback_order(spark):
    schema = "codigo string"

    def broken():
        raise RuntimeError("source unavailable")

    def failing_lazily():
        return spark.range(1).select(F.raise_error(F.lit("unreadable")).cast("string").alias("codigo"))

    def empty():
        return spark.createDataFrame([], schema)

    def filled():
        return spark.createDataFrame([("X",)], schema)

    assert scan_with_fallback(spark, [broken, filled], schema).collect()[0].codigo == "X"
    assert scan_with_fallback(spark, [failing_lazily, filled], schema).count() == 1
    # A readable but empty source is accepted.
    assert scan_with_fallback(spark, [empty, filled], schema).count() == 0
    assert scan_with_fallback(spark, [broken], schema).count() == 0


@pytest.mark.parametrize("flt,expected", [
    ([("codigo", "!=", "A")], {2, 3}),
    ([("cantidad", "<", 2)], {1}),
    # "2,5" is not a readable number, so it fails every comparison.
    ([("cantidad", ">", 1), ("cantidad", "<=", 3)], {3}),
    ([("codigo", "starts_with", "B")], {2}),
    ([("fecha_salida", "ends_with", "2024")], {1}),
    ([("fecha_salida", "date_prefix", "2025")], {3}),
    ([("linea", "blank", True)], {1, 2, 3}),
    ([], {1, 2, 3}),
])
def test_grid_filters(spark, flt, expected):
    rows = _issue_rows(spark, [(1, "05/03/2024", "A", "1"), (2, "nan", "B", "2,5"),
                               (3, "2025-01-02 00:00:00", "C", " 3 ")])
    assert {r.id for r in filter_columns(rows, flt).collect()} == expected


def test_year_partitions_are_pruned_by_date_filters(spark, sf001, scratch):
    from stockflow.operators import dashboard as D
    from stockflow.operators.filters import ItemFilter, filter_year
    from stockflow.sources.tables import ledger, scan_ledger

    path = os.path.join(scratch, "stored")
    append_ledger(ledger(spark, sf001, "salidas"), path, ISSUES)
    stored = scan_ledger(spark, path, "salidas")
    flt = ItemFilter(codigo="6-06-00017", start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31))
    rows = D.filtered(stored, "salidas", flt)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(anio" in plan and "anio#" in plan
    plain = D.filtered(ledger(spark, sf001, "salidas"), "salidas", flt)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, plain.collect()))
    by_year = filter_year(stored, "fecha_salida", 2025).drop("anio")
    assert by_year.count() == filter_year(ledger(spark, sf001, "salidas"), "fecha_salida", 2025).count()
