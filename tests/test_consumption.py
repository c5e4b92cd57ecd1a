"""Consumption analyses against DuckDB reference SQL and small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.operators import consumption as C
from stockflow.plans import consumption as P

CASES = [
    ("annual_demand", P.annual_demand),
    ("observation_window", P.observation_window),
    ("item_rotation", P.item_rotation_report),
    ("top_rotation_items", P.top_rotation_items),
    ("issue_gaps", P.issue_gaps),
    ("mtbo_by_item", P.mtbo_by_item_report),
    ("mtbo_by_line", P.mtbo_by_line_report),
    ("top_fastest_per_line", P.top_fastest_per_line),
    ("top_annual_demand", P.top_annual_demand),
    ("annual_demand_by_line", P.annual_demand_by_line),
]


def _movements(spark, rows):
    # Invented issue lines: (id, codigo, item, linea, day of March 2026, qty).
    data = [(i, c, it, ln, None if d is None else dt.date(2026, 3, d), float(q))
            for i, c, it, ln, d, q in rows]
    df = spark.createDataFrame(
        data, "id long, codigo string, item string, linea string, fecha date, qty double")
    return df.withColumn("qty", F.col("qty").cast("decimal(28,8)"))


def test_gaps_repeat_day_and_mean(spark):
    m = _movements(spark, [(1, "A", "x", None, 1, 1), (2, "A", "x", None, 1, 1),
                           (3, "A", "x", None, 4, 1), (4, "A", "x", None, 11, 1)])
    gaps = {r.id: r.dias_transcurridos for r in C.issue_gaps(m).collect()}
    assert gaps == {1: None, 2: 0, 3: 3, 4: 7}
    (row,) = C.mtbo_by_item(m).collect()
    assert (row.total_veces_solicitado, row.promedio_dias_entre_salidas) == (4, 3.3)


def test_mean_rounds_half_even(spark):
    m = _movements(spark, [(i, "A", "x", None, d, 1) for i, d in
                           enumerate([1, 1, 1, 1, 2])])
    (row,) = C.mtbo_by_item(m).collect()
    assert row.promedio_dias_entre_salidas == 0.2


def test_renamed_item_keeps_code_gap(spark):
    m = _movements(spark, [(1, "A", "X", None, 1, 1), (2, "A", "Y", None, 5, 1),
                           (3, "A", "Y", None, 7, 1)])
    rows = C.mtbo_by_item(m).collect()
    assert [(r.item, r.total_veces_solicitado, r.promedio_dias_entre_salidas)
            for r in rows] == [("Y", 2, 3.0)]


def test_annual_need_rounding(spark):
    # 48 units over 31 days: 565 half-even, 566 rounded up; 1 unit over 2 days: 182.
    m = _movements(spark, [(1, "A", "x", "L", 1, 24), (2, "A", "x", "L", 31, 24)])
    (row,) = C.annual_demand(m).collect()
    assert row.necesidad_anual == 565
    (line,) = C.annual_demand_by_line(m).collect()
    assert line.necesidad_anual == 566
    m2 = _movements(spark, [(1, "B", "y", None, 1, 1), (2, "C", None, None, 2, 0)])
    rows = C.annual_demand(m2).collect()
    assert [(r.codigo, r.necesidad_anual) for r in rows] == [("B", 182)]


def test_window_counts_null_items(spark):
    m = _movements(spark, [(1, "A", None, None, 1, 5), (2, "A", "x", None, 10, 5)])
    (w,) = C.observation_window(m).collect()
    assert w.dias_periodo == 10


def test_gaps_unchanged_by_partitioning(spark, sf001):
    base = P.issue_gaps(spark, sf001)
    spread = C.issue_gaps(C.dated(P.scoped_issues(spark, sf001).repartition(17)))
    a = sorted((r.id, r.dias_transcurridos) for r in base.collect())
    b = sorted((r.id, r.dias_transcurridos) for r in spread.collect())
    assert a == b
