"""Workbook staging and imports against a brute-force Python reading of the
same rules, plus small cases."""

from __future__ import annotations

import os
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockflow.operators.imports import assign_row_ids, select_rows_for_import
from stockflow.plans import imports as P
from stockflow.schemas import ISSUES, RECEIPTS
from stockflow.sources import sheets


def _raw_rows(data_dir):
    table = pq.read_table(os.path.join(data_dir, "sheet_rows.parquet")).to_pylist()
    seen = {}
    for r in table:
        seen.setdefault((r["path"], r["row_no"]), r)
    return list(seen.values())


def _clean_issue(v):
    if v is None:
        return None
    v = unicodedata.normalize("NFKC", v)
    v = v.replace("≥", ">=").replace("≤", "<=")
    for ch in "‐–—":
        v = v.replace(ch, "-")
    v = v.replace("ˋ", "`").replace(" ", " ")
    return v.encode("cp1252", errors="ignore").decode("cp1252")


def _clean_receipt(v):
    if v is None:
        return None
    for ch in "‐–—":
        v = v.replace(ch, "-")
    return v


def _nonempty(cells):
    return any(c is not None and c != "" for c in (cells or []))


def brute_force_stage(data_dir, kind):
    rows = [r for r in _raw_rows(data_dir) if r["path"].startswith(kind.landing_prefix)]
    headers = {r["path"]: r["cells"] for r in rows if r["row_no"] == 8 and _nonempty(r["cells"])}
    clean = _clean_issue if kind.name == "salidas" else _clean_receipt
    out = []
    for r in rows:
        head = headers.get(r["path"])
        if head is None or r["row_no"] <= 8 or not _nonempty(r["cells"]):
            continue
        cells = r["cells"]
        values = {}
        for text, column in kind.headers:
            if column is None:
                continue
            pos = head.index(text) if text in head else -1
            values[column] = cells[pos] if 0 <= pos < len(cells) else None
        doc_header = next(t for t, c in kind.headers if c == kind.document_column)
        if doc_header in head and values[kind.document_column] in (None, ""):
            continue
        row = {c: clean(values.get(c)) for c in kind.text_columns}
        out.append((r["path"], r["row_no"], *[row[c] for c in kind.text_columns]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("kind", [ISSUES, RECEIPTS], ids=["salidas", "ingresos"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staging_matches_brute_force(spark, request, kind, which):
    data_dir = request.getfixturevalue(which)
    staged = sheets.stage_exports(sheets.read_sheet_rows(spark, data_dir), kind)
    got = sorted((tuple(r) for r in staged.drop("arrived").collect()), key=repr)
    assert got == brute_force_stage(data_dir, kind)


def test_import_appends_new_keys(spark, sf001):
    imported = P.import_issues(spark, sf001)
    ids = [r.id for r in imported.select("id").collect()]
    current = spark.read.parquet(os.path.join(sf001, "salidas.parquet")).agg(F.max("id")).first()[0]
    assert len(ids) == len(set(ids)) == len(brute_force_stage(sf001, ISSUES))
    assert min(ids) > current
    assert imported.columns == list(ISSUES.columns)


def test_file_status_matches_brute_force(spark, sf001):
    got = {r.path: (r.ledger, r.estado, r.filas) for r in P.import_file_status(spark, sf001).collect()}
    counts = {}
    for kind in (ISSUES, RECEIPTS):
        for row in brute_force_stage(sf001, kind):
            counts[row[0]] = counts.get(row[0], 0) + 1
    rows = _raw_rows(sf001)
    paths = {r["path"] for r in rows if r["path"].startswith("landing/")}
    headed = {r["path"] for r in rows if r["row_no"] == 8 and _nonempty(r["cells"])}
    expected = {p: (p.split("/")[1], "procesado" if p in headed else "error",
                    counts.get(p, 0) if p in headed else 0) for p in paths}
    assert got == expected
    assert any(v[1] == "error" for v in got.values())


def test_catalog_supply_and_plan(spark, sf001):
    rows = _raw_rows(sf001)
    cat = [r for r in rows if r["path"] == sheets.CATALOG_PATH]
    head = next(r["cells"] for r in cat if r["row_no"] == 1)
    names = ["id", "Código", "Clasificación", "Descripción", "Objeto", "Observación"]
    expected = sorted(
        tuple(r["cells"][head.index(n)] if head.index(n) < len(r["cells"]) else None for n in names)
        for r in cat if r["row_no"] > 1 and _nonempty(r["cells"]))
    got = sorted(tuple(r) for r in P.load_budget_catalog(spark, sf001).collect())
    assert got == expected

    params = {}
    for r in sorted((r for r in rows if r["path"] == sheets.SUPPLY_PARAMETERS_PATH and r["row_no"] > 1),
                    key=lambda r: r["row_no"]):
        c = (r["cells"] + [None] * 3)[:3]
        code = (c[0] or "").strip(" ")
        if code:
            lt = (c[1] or "").strip(" ")
            params[code] = int(lt) if lt.lstrip("+-").isdigit() else None
    got = {r.codigo: r.lead_time_dias for r in P.load_supply_parameters(spark, sf001).collect()}
    assert got == params

    plan = set()
    for r in rows:
        if r["path"] == sheets.OVERHAUL_PLAN_PATH and r["row_no"] > 1:
            c = (r["cells"] + [None] * 2)[:2]
            code, year = (c[0] or "").strip(" "), (c[1] or "").strip(" ")
            if code and year.lstrip("+-").isdigit():
                plan.add((code, int(year)))
    assert {tuple(r) for r in P.load_overhaul_plan(spark, sf001).collect()} == plan


def test_missing_catalog_column_fails(spark):
    # Invented catalogue sheet lacking the "Objeto" column.
    rows = spark.createDataFrame(
        [(sheets.CATALOG_PATH, 1, None, ["id", "Código", "Clasificación", "Descripción", "Observación"]),
         (sheets.CATALOG_PATH, 2, None, ["1", "31120", "X", "Y", None])],
        "path string, row_no int, arrived timestamp, cells array<string>")
    with pytest.raises(sheets.MissingColumnsError):
        sheets.load_budget_catalog(rows)


def test_selection_and_row_ids(spark, sf001):
    staged = P.staged_issues(spark, sf001)
    chosen = staged.where(F.col("row_no") % 2 == 0).select("path", "row_no")
    extra = spark.createDataFrame([("nowhere.xlsx", 9)], "path string, row_no int")
    picked = select_rows_for_import(staged, chosen.unionByName(extra))
    assert picked.count() == chosen.count()
    assert select_rows_for_import(staged, chosen.limit(0)).count() == 0
    keyed = assign_row_ids(P.staged_issues(spark, sf001).withColumn("arrived", F.lit(None)), 100)
    rows = sorted((r.path, r.row_no, r.id) for r in keyed.select("path", "row_no", "id").collect())
    ids = [i for _, _, i in rows]
    # Keys follow file then row order, are unique and lie above the start.
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and ids[0] > 100


def test_issue_cleaner_cases(spark):
    from stockflow.functions.text import clean_issue_text
    # Invented cells with characters the issues cleaner rewrites.
    cases = ["m²", "Nº 5", "≥ 5", "Ø 50mm", '½"', "10 µF", "a‐b–c—d", "xˋy", "a b", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(clean_issue_text("t")).collect()]
    assert got == [_clean_issue(c) for c in cases]
    assert got[:6] == ["m2", "No 5", ">= 5", "Ø 50mm", '12"', "10 F"]


def test_issue_cleaner_can_keep_unmappable_characters(spark):
    from stockflow.functions.text import clean_issue_text
    # Invented cells: a micro sign and a symbol outside Windows-1252.
    df = spark.createDataFrame([("10 µF ≥ 5",), ("x ✓",)], "t string")
    kept = [r[0] for r in df.select(clean_issue_text("t", drop_unmappable=False)).collect()]
    dropped = [r[0] for r in df.select(clean_issue_text("t")).collect()]
    assert kept == ["10 μF >= 5", "x ✓"] and dropped == ["10 F >= 5", "x "]
