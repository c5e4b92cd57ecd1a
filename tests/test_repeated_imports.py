"""Importing again, in parts and after a stop. All rows are made up."""

from __future__ import annotations

import datetime

from stockflow.plans.imports import import_workbooks, refresh_live_receipts_ledger
from stockflow.schemas import RECEIPTS
from stockflow.sources.ledger_store import append_ledger, read_ledger
from stockflow.sources.tables import ledger
from stockflow.streaming.imports import import_batch, imported_rows, imported_status

AT = datetime.datetime(2026, 1, 1)
PATH = "landing/ingresos/x.xlsx"
SHEET = "path string, row_no int, arrived timestamp, cells array<string>"
HEADER = (PATH, 8, AT, ["Código Ingreso", "Cantidad"])


def lines(numbers):
    return [(PATH, n, AT, [f"I-{n}", "1"]) for n in numbers]


def test_second_import_into_one_ledger(spark, scratch):
    empty = spark.createDataFrame([], RECEIPTS.text_schema())
    old = spark.createDataFrame([(50, *[None] * (len(RECEIPTS.columns) - 1))], RECEIPTS.text_schema())
    target = f"{scratch}/ledger"
    append_ledger(old, target, RECEIPTS)
    rows = spark.createDataFrame([HEADER, *lines(range(9, 40))], SHEET)
    runs = [import_workbooks(spark, rows, RECEIPTS, empty, target, f"{scratch}/status").collect()
            for _ in range(2)]
    assert [len(r) for r in runs] == [31, 31]
    ids = [r.id for r in read_ledger(spark, target, RECEIPTS).collect()]
    assert len(set(ids)) == 63 and min(ids) == 50
    assert max(r.id for r in runs[0]) < min(r.id for r in runs[1])


def test_workbook_in_several_parts(spark, scratch):
    def batch(rows, number):
        import_batch(spark, spark.createDataFrame(rows, SHEET), number, RECEIPTS, scratch, 7)

    def codes():
        return sorted(r.codigo_ingreso for r in imported_rows(spark, scratch, RECEIPTS).collect())

    batch(lines(range(9, 12)), 0)                       # the header is still to come
    assert codes() == []
    assert imported_status(spark, scratch).first().estado == "error"
    for _ in range(2):                                  # the second time after a stop
        batch([HEADER, *lines(range(11, 20))], 1)
        assert codes() == sorted(f"I-{n}" for n in range(9, 20))
    batch(lines(range(15, 46)), 2)
    got = imported_rows(spark, scratch, RECEIPTS).collect()
    assert codes() == sorted(f"I-{n}" for n in range(9, 46))
    assert len({r.id for r in got}) == 37 and min(r.id for r in got) > 7
    status = imported_status(spark, scratch).collect()
    assert [(r.estado, r.filas) for r in status] == [("procesado", 37)]


def test_live_ledger_keeps_its_rows(spark, sf0001, scratch):
    old = {tuple(r) for r in ledger(spark, sf0001, "ingresos").collect()}
    sizes = []
    for _ in range(2):
        rows = refresh_live_receipts_ledger(spark, sf0001, f"{scratch}/l", f"{scratch}/s").collect()
        assert old <= {tuple(r) for r in rows} and len({r.id for r in rows}) == len(rows)
        sizes.append(len(rows))
    assert sizes[1] - sizes[0] == sizes[0] - len(old) > 0
    status = spark.read.parquet(f"{scratch}/s").where("estado = 'error'").collect()
    assert status and all(r.mensaje for r in status)
