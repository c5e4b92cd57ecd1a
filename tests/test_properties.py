"""Property tests: exact rounding against fractions, gaps against a
brute-force reading, and invariants that tie the queries together."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.functions.exact import ceil_ratio, round_half_even_ratio
from stockflow.operators import consumption as C
from stockflow.plans import consumption as PC
from stockflow.plans import dashboards as PD
from stockflow.plans import search as PS


def _half_even(fr: Fraction) -> int:
    floor = fr.numerator // fr.denominator
    rest = fr - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        return floor + 1
    return floor


ratios = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 9999),
                            st.integers(1, 5000)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(ratios)
def test_exact_rounding_matches_fractions(spark, cases):
    rows = [(f"{whole}.{frac:04d}", den) for whole, frac, den in cases]
    df = spark.createDataFrame(rows, "num string, den long").withColumn(
        "num", F.col("num").cast("decimal(28,8)"))
    got = df.select(round_half_even_ratio(F.col("num"), F.col("den")).alias("e"),
                    ceil_ratio(F.col("num"), F.col("den")).alias("c")).collect()
    for (num, den), row in zip(rows, got):
        exact = Fraction(num) / den
        assert row.e == _half_even(exact)
        assert row.c == -((-exact.numerator) // exact.denominator)


histories = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 28)),
                     min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(histories)
def test_gaps_match_brute_force(spark, history):
    # Invented issue lines: (code, day of February 2026); ids in list order.
    rows = [(i, code, "x", None, dt.date(2026, 2, day), 1.0) for i, (code, day) in enumerate(history)]
    df = spark.createDataFrame(rows, "id long, codigo string, item string, linea string, "
                                     "fecha date, qty double")
    got = {r.id: r.dias_transcurridos for r in C.issue_gaps(df).collect()}
    expected = {}
    for code in {c for c, _ in history}:
        ordered = sorted((d, i) for i, (c, d) in enumerate(history) if c == code)
        for k, (day, i) in enumerate(ordered):
            expected[i] = None if k == 0 else day - ordered[k - 1][0]
    assert got == expected


def test_gaps_sum_to_first_and_last_date(spark, sf001):
    gaps = PC.issue_gaps(spark, sf001)
    per_code = gaps.groupBy("codigo").agg(
        F.coalesce(F.sum("dias_transcurridos"), F.lit(0)).alias("s"),
        F.datediff(F.max("fecha_salida"), F.min("fecha_salida")).alias("span"))
    assert per_code.where(F.col("s") != F.col("span")).count() == 0


def test_monthly_issues_sum_to_kpis(spark, sf001):
    monthly = PD.monthly_issues_by_location(spark, sf001).agg(F.sum("cantidad")).first()[0] or 0.0
    shares = PD.issues_share_by_location(spark, sf001)
    kpi = PD.issues_kpis(spark, sf001).first().suma_cantidad
    assert abs(monthly - kpi) < 1e-6
    assert abs((shares.agg(F.sum("cantidad")).first()[0] or 0.0) - kpi) < 1e-6


def test_all_terms_within_any_term(spark, sf001):
    every = {r.doc_id for r in PS.search_all_terms(spark, sf001, "thtion eriner").collect()}
    some = {r.doc_id for r in PS.search_any_term(spark, sf001, "thtion eriner").collect()}
    assert every <= some
