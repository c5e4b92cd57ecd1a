"""A hot item code holding a third of the rows, and the catalogue fallback."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from stockflow.operators import consumption as C
from stockflow.operators import quality as Q
from stockflow.plans import imports as I


def _hot_movements(spark):
    # Invented issue lines: code H holds a third of 30,000 rows, spread over
    # three years with many same-day repeats; 200 other codes share the rest.
    base = dt.date(2022, 1, 1)
    rows = []
    for i in range(30_000):
        code = "H" if i % 3 == 0 else f"C{i % 200:03d}"
        day = base + dt.timedelta(days=(i * 7919) % 1100)
        rows.append((i, code, "x", None, day, 1.0))
    return rows, spark.createDataFrame(
        rows, "id long, codigo string, item string, linea string, fecha date, qty double"
    ).repartition(16)


def test_hot_code_gaps_match_lag(spark):
    rows, df = _hot_movements(spark)
    got = {r.id: r.dias_transcurridos for r in C.issue_gaps(df).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE m (id BIGINT, codigo VARCHAR, fecha DATE)")
    con.executemany("INSERT INTO m VALUES (?, ?, ?)", [(r[0], r[1], r[4]) for r in rows])
    expected = dict(con.execute(
        "SELECT id, CAST(date_diff('day', lag(fecha) OVER (PARTITION BY codigo ORDER BY fecha, id), fecha) AS INT)"
        " FROM m").fetchall())
    assert got == expected


def test_hot_copy_group_counts(spark):
    # Invented ledger lines: one line repeated 10,000 times among 20,000 rows.
    rows = [(i, "DOC-1" if i < 10_000 else f"DOC-{i}", "A", "1") for i in range(20_000)]
    df = spark.createDataFrame(rows, "id long, codigo_salida string, codigo string, cantidad string")
    groups = Q.copy_groups(df.repartition(16)).where(F.col("copias") > 1).collect()
    assert [(g.copias, g.id_primero) for g in groups] == [(10_000, 0)]


def test_catalogue_fallback_to_empty(spark, sf001, scratch):
    # Sheet rows without the catalogue workbook: the workbook source fails,
    # no database is configured, so the result is an empty six-column table.
    rows = spark.read.parquet(f"{sf001}/sheet_rows.parquet").where(
        ~F.col("path").startswith("catalogo/"))
    path = f"{scratch}/no_catalogue"
    rows.write.parquet(f"{path}/sheet_rows.parquet")
    result = I.budget_catalog_fallback(spark, path)
    assert result.count() == 0
    assert result.columns == ["id", "codigo", "clasificacion", "descripcion", "objeto", "observacion"]
    assert I.budget_catalog_fallback(spark, sf001).count() > 0
