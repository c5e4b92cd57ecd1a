"""Workbooks built by hand for the test, good ones among broken ones."""

from __future__ import annotations

import datetime
import io
import os
import zipfile

from stockflow.sources.xlsx import parse_workbooks, read_workbooks, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows: str, settings: str = "") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{settings}<sheets>'
                      '<sheet name="B" sheetId="2" r:id="r2"/><sheet name="A" sheetId="1" r:id="r1"/>'
                      '</sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">'
                      '<Relationship Id="r1" Target="worksheets/notes.xml"/>'
                      '<Relationship Id="r2" Target="/xl/worksheets/data.xml"/></Relationships>')
        book.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts>'
                      '<numFmt numFmtId="170" formatCode="dd/mm/yyyy"/>'
                      '<numFmt numFmtId="171" formatCode="0.00&quot; days&quot;"/></numFmts>'
                      '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/>'
                      '<xf numFmtId="171"/></cellXfs></styleSheet>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Fecha</t></si>'
                      '<si><r><t xml:space="preserve">a </t></r><r><t>&lt;b</t></r></si></sst>')
        book.writestr("xl/worksheets/notes.xml", f'<worksheet xmlns="{MAIN}"/>')
        book.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}'
                      '</sheetData></worksheet>')
    return out.getvalue()


GOOD = workbook(
    '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" s="1"><v>46086</v></c><c r="D2"><v>2.50</v></c>'
    '<c r="E2"/></row><row r="4"><c r="A4"/></row>'
    '<row><c t="s"><v>1</v></c><c s="2"><v>46086.5</v></c><c s="3"><v>3.0</v></c>'
    '<c t="inlineStr"><is><t> x </t></is></c></row>')
EXPECTED = [(2, ["Fecha", "2026-03-05 00:00:00", None, "2.5"]),
            (5, ["a <b", "2026-03-05 12:00:00", "3", " x "])]


def test_broken_files_stop_no_other(spark):
    at = datetime.datetime(2026, 1, 1)
    files = [("a", at, GOOD), ("b", at, GOOD[:200]), ("c", at, b""), ("d", at, b"<html></html>"),
             ("e", at, GOOD), ("f", at, workbook(""))]
    table = spark.createDataFrame(files, "path string, arrived timestamp, content binary")
    got = parse_workbooks(table.coalesce(1)).collect()
    for path in "ae":
        assert [(r.row_no, r.cells) for r in got if r.path == path] == EXPECTED
    failed = [r for r in got if r.estado == "error"]
    assert [(r.path, r.row_no, r.cells) for r in failed] == [(p, 0, None) for p in "bcd"]
    assert all(r.mensaje for r in failed) and len(got) == 7


def test_files_in_a_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "one.xlsx"), "wb") as file:
        file.write(GOOD)
    got = read_workbooks(spark, os.path.join(scratch, "in"), root=scratch).collect()
    assert [(r.path, r.row_no, r.cells) for r in got] == [("in/one.xlsx", *x) for x in EXPECTED]


def test_dates_of_other_kinds():
    cells = ('<row r="1"><c s="1"><v>43538.25</v></c><c t="d"><v>2023-03-15T00:00:00</v></c>'
             '<c t="d"><v>2023-03-15</v></c><c t="d"><v>2023-03-15T13:30:00.000Z</v></c></row>')
    expected = ["2023-03-15 00:00:00", "2023-03-15 00:00:00", "2023-03-15 13:30:00"]
    for settings, first in (('<workbookPr date1904="1"/>', "2023-03-15 06:00:00"),
                            ('<workbookPr date1904="0"/>', "2019-03-14 06:00:00")):
        assert [*sheet_rows(workbook(cells, settings))] == [(1, [first, *expected])]
