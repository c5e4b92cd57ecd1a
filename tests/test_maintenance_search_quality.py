"""Maintenance, search, lineage and quality jobs against DuckDB reference
SQL, plus accuracy checks of the approximate aggregates."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockflow.operators import lineage as L
from stockflow.operators import search as S
from stockflow.plans import consumption as C
from stockflow.plans import maintenance as M
from stockflow.plans import quality as Q
from stockflow.plans import search as SP
from tests.helpers import duck_rows, lenient_date_sql

CASES = [
    ("unplanned_work_orders", M.unplanned_work_orders),
    ("unplanned_counts_by_line_system", M.unplanned_counts_by_line_system),
    ("search_all_terms", SP.search_all_terms),
    ("search_any_term", SP.search_any_term),
    ("search_registry", SP.search_registry),
    ("duplicate_import_audit", Q.duplicate_import_audit),
    ("ledger_quality_report", Q.ledger_quality_report),
    ("resolve_code_lineage", Q.resolve_code_lineage),
    ("demand_by_code_lineage", Q.demand_by_code_lineage),
]


def test_unplanned_rows_arrive_in_id_order(spark, sf0001):
    ids = [r.id for r in M.unplanned_work_orders(spark, sf0001).select("id").collect()]
    assert ids == sorted(ids)


def test_all_terms_subset_of_any_term(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    every = {r.doc_id for r in S.search_all_terms(docs, "thtion eriner zzqx").collect()}
    some = {r.doc_id for r in S.search_any_term(docs, "thtion eriner zzqx").collect()}
    assert every <= some
    assert S.search_all_terms(docs, "   ").count() == docs.count()


def test_components_on_chains_cycles_and_merges(spark):
    # Invented code links: a chain, a cycle, a merge and an isolated code.
    rows = [("B", "A"), ("C", "B"), ("D", "C"), ("X", "Y"), ("Y", "Z"), ("Z", "X"),
            ("M", "K"), ("N", "K"), ("Q", None), (" A ", "nan"), ("", "P")]
    ledger = spark.createDataFrame(rows, "codigo string, codigo_anterior string")
    got = {r.codigo: (r.raiz, r.miembros) for r in L.resolve_code_lineage(ledger).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4),
                   "X": ("X", 3), "Y": ("X", 3), "Z": ("X", 3),
                   "K": ("K", 3), "M": ("K", 3), "N": ("K", 3), "Q": ("Q", 1), "P": ("P", 1)}


def test_long_chain_converges(spark):
    # Invented chain of 300 codes, each replacing the previous one.
    rows = [(f"C{i:04d}", f"C{i - 1:04d}") for i in range(1, 300)]
    ledger = spark.createDataFrame(rows, "codigo string, codigo_anterior string")
    got = L.resolve_code_lineage(ledger)
    assert got.where(F.col("raiz") != "C0000").count() == 0
    assert got.select(F.max("miembros")).first()[0] == 300


def test_approx_distinct_within_tolerance(spark, sf001):
    got = {(r.mes, r.ubicacion): (r.filas, r.items_aprox)
           for r in Q.approx_distinct_items_by_month(spark, sf001).collect()}
    _, exact = duck_rows(sf001, f"""
        SELECT strftime({lenient_date_sql('fecha_salida')}, '%Y-%m') AS mes,
               COALESCE(ubicacion, '') AS u, count(*) AS filas, count(DISTINCT codigo) AS items
        FROM salidas GROUP BY 1, 2 HAVING mes IS NOT NULL""")
    assert len(got) == len(exact)
    for mes, u, filas, items in exact:
        f, approx = got[(mes, u)]
        assert f == filas
        assert abs(approx - items) <= 0.05 * items + 1


def test_gap_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.codigo: r for r in C.approx_gap_quantiles(spark, sf001).collect()}
    from stockflow.functions.parsing import strict_date
    from stockflow.operators import consumption as CO
    rows = spark.read.parquet(f"{sf001}/salidas.parquet").select(
        "id", "codigo", strict_date("fecha_salida").alias("fecha"))
    by_code = defaultdict(list)
    for r in CO.issue_gaps(rows).where(F.col("dias_transcurridos").isNotNull()).collect():
        by_code[r.codigo].append(r.dias_transcurridos)
    assert set(got) == set(by_code)
    for code, values in by_code.items():
        values.sort()
        n = len(values)
        row = got[code]
        assert row.n_gaps == n
        for q, v in ((0.5, row.mediana_dias), (0.9, row.p90_dias)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (code, q)
