"""Workbooks that land in a folder while the import stops and starts. All files
are made up for the test."""

from __future__ import annotations

import os

from stockflow.streaming import workbooks
from stockflow.sources.xlsx import stream_workbooks
from tests.test_xlsx import workbook


def export(document: str, codes: list[str]) -> bytes:
    def row(number: int, cells: list[str]) -> str:
        return f'<row r="{number}">' + "".join(
            f'<c t="inlineStr"><is><t>{x}</t></is></c>' for x in cells) + "</row>"

    rows = [row(8, [document, "Cantidad", "Item"])]
    rows += [row(9 + i, [code, "1", f"item {code}"]) for i, code in enumerate(codes)]
    return workbook("".join([*rows, row(99, ["", "TOTAL"])]))


def land(folder: str, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        path = os.path.join(folder, "uploads", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)


def test_each_file_once_across_restarts(spark, scratch):
    target = f"{scratch}/ledgers"

    def run():
        files = stream_workbooks(spark, f"{scratch}/in", root=f"{scratch}/in", files_per_batch=2)
        workbooks.import_as_they_land(files, target, f"{scratch}/checkpoint", {"salidas": 70})
        lines = workbooks.imported_lines(spark, target).collect()
        return sorted((r.path, r.row_no, r.ledger, r.documento, r.item) for r in lines)

    issues = export("Código Salida", ["S-1", "S-2", "S-3"])
    land(f"{scratch}/in", {"salidas/a.xlsx": issues, "salidas/broken.xlsx": issues[:100],
                           "salidas/empty.xlsx": workbook(""), "other/x.xlsx": issues,
                           "ingresos/b.xlsx": export("Código Ingreso", ["I-1"])})
    first = run()
    assert first == [("uploads/ingresos/b.xlsx", 9, "ingresos", "I-1", "item I-1")] + [
        ("uploads/salidas/a.xlsx", 8 + i, "salidas", f"S-{i}", f"item S-{i}") for i in (1, 2, 3)]
    assert run() == first
    land(f"{scratch}/in", {"salidas/again.xlsx": issues, "ingresos/none.xlsx": workbook('<row r="3"/>')})
    assert len(run()) == 7
    status = {r.path.split("/", 1)[1]: r for r in workbooks.import_status(spark, target).collect()}
    assert {k: (r.estado, r.filas) for k, r in status.items()} == {
        "salidas/a.xlsx": ("procesado", 3), "salidas/again.xlsx": ("procesado", 3),
        "ingresos/b.xlsx": ("procesado", 1), "salidas/broken.xlsx": ("error", 0),
        "salidas/empty.xlsx": ("error", 0), "ingresos/none.xlsx": ("error", 0)}
    assert all((r.mensaje is None) == (r.estado == "procesado") for r in status.values())
    ids = [r.id for r in spark.read.parquet(f"{target}/salidas").collect()]
    assert len(set(ids)) == 6 and min(ids) > 70


def test_repeated_batch_writes_nothing_twice(spark, scratch):
    files = spark.createDataFrame(
        [(f"uploads/salidas/{i}.xlsx", None, export("Código Salida", ["S-1"])) for i in range(3)],
        "path string, arrived timestamp, content binary")
    for number in (0, 0, 1):        # stopped before the first batch was logged, then sent again
        workbooks.import_files(spark, files, number, scratch, {})
    assert workbooks.imported_lines(spark, scratch).count() == 3
    assert workbooks.import_status(spark, scratch).count() == 3
