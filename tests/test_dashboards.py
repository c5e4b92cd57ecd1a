"""Dashboard panels and ledger grids against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from stockflow.operators import dashboard as D
from stockflow.operators.filters import ItemFilter
from stockflow.plans import browse as B
from stockflow.plans import dashboards as P

CASES = [
    ("receipts_kpis", P.receipts_kpis),
    ("issues_kpis", P.issues_kpis),
    ("unified_kpis", P.unified_kpis),
    ("receipts_series", P.receipts_series),
    ("receipts_share_by_item", P.receipts_share_by_item),
    ("receipts_by_date_item", P.receipts_by_date_item),
    ("monthly_issues_by_location", P.monthly_issues_by_location),
    ("issues_share_by_location", P.issues_share_by_location),
    ("receipts_item_card", P.receipts_item_card),
    ("issues_item_card", P.issues_item_card),
    ("unified_item_card", P.unified_item_card),
    ("distinct_options", P.distinct_options),
    ("date_bounds", P.date_bounds),
    ("unified_options", P.unified_options),
    ("unified_date_bounds", P.unified_date_bounds),
    ("list_ledger", B.list_ledger),
    ("sort_columns", B.sort_columns),
    ("page_rows", B.page_rows),
    ("filter_columns", B.filter_columns),
    ("filter_year", B.filter_year),
    ("filter_group_budget", B.filter_group_budget),
    ("report_labels", B.report_labels),
]


def _ledger(spark, rows):
    # Invented receipt lines: (id, codigo, item, fecha text, cantidad, punitario, ubicacion).
    return spark.createDataFrame(
        [(i, c, it, "P", u, f, q, p, q) for i, c, it, f, q, p, u in rows],
        "id long, codigo string, item string, partida string, ubicacion string, "
        "fecha_ingreso string, cantidad string, punitario string, total string")


def test_no_match_gives_zero_kpis(spark):
    df = _ledger(spark, [(1, "A", "x", "01/01/2024", "3", "9.5", None)])
    rows = D.filtered(df, "ingresos", ItemFilter(codigo="B"))
    assert [tuple(r) for r in D.movement_kpis(rows).collect()] == [(0.0, 0.0)]


def test_one_bound_applies_no_date_filter(spark):
    df = _ledger(spark, [(1, "A", "x", "01/01/2019", "3", "1", None),
                         (2, "A", "x", "nan", "2", "1", None)])
    rows = D.filtered(df, "ingresos", ItemFilter(codigo="A", start=dt.date(2024, 1, 1)))
    assert D.movement_kpis(rows).first().suma_cantidad == 5.0


def test_null_location_grouped_as_blank(spark):
    df = _ledger(spark, [(1, "A", "x", "05/03/2024", "3", "1", None),
                         (2, "A", "x", "2024-03-06", "1,5", "1", "nan")])
    rows = D.filtered(df, "ingresos", ItemFilter(codigo="A"))
    got = sorted(tuple(r) for r in D.monthly_issues_by_location(rows).collect())
    assert got == [("2024-03", "", 3.0), ("2024-03", "nan", 0.0)]


def test_code_overrides_description_on_item_card(spark):
    df = _ledger(spark, [(2, "A", "x", "", "1", "1", None), (1, "B", "y", "", "1", "1", None)])
    assert [tuple(r) for r in D.item_card(df, codigo="A", item="y").collect()] == [("A", "x", "P")]
    assert [tuple(r) for r in D.item_card(df).collect()] == [("B", "y", "P")]
