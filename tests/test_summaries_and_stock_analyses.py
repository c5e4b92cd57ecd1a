"""Stored summaries, stock analyses and order progress against reference SQL and
plain recomputation."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockflow.functions.parsing import day_first_date, month_label
from stockflow.operators.summaries import (
    distinct_items_by_span,
    read_summary,
    update_item_sketches,
    update_summary,
)
from stockflow.plans import  stock
from stockflow.schemas import ISSUES
from stockflow.sources.tables import ledger
from stockflow.streaming.progress import follow_work_orders, work_order_progress


def test_summary_reads_new_rows_only(spark, sf0001, scratch):
    rows = ledger(spark, sf0001, "salidas")
    middle = rows.agg(F.expr("percentile(id, 0.4)").cast("long")).first()[0]
    update_summary(rows.where(F.col("id") <= middle), ISSUES, f"{scratch}/parts")
    # Old rows that changed since are not looked at again.
    later = rows.withColumn("cantidad", F.when(F.col("id") <= middle, "1e9").otherwise(F.col("cantidad")))
    for _ in range(2):
        update_summary(later, ISSUES, f"{scratch}/parts")
    update_summary(rows, ISSUES, f"{scratch}/whole")
    parts, whole = ({tuple(r) for r in read_summary(spark, f"{scratch}/{x}").collect()} for x in ("parts", "whole"))
    assert parts == whole and len(whole) > 100


def test_distinct_items_of_every_span(spark, sf0001, scratch):
    rows = ledger(spark, sf0001, "salidas")
    middle = rows.agg(F.expr("percentile(id, 0.4)").cast("long")).first()[0]
    for part in (rows.where(F.col("id") <= middle), rows, rows):
        update_item_sketches(part, scratch)
    lines = rows.select(month_label(day_first_date("fecha_salida")).alias("mes"), "codigo").where(
        "mes is not null").collect()
    months = sorted({r.mes for r in lines})
    got = {(r.desde, r.hasta): r for r in distinct_items_by_span(spark, scratch).collect()}
    assert sorted(got) == [(a, b) for a in months for b in months if a <= b]
    for (a, b), r in got.items():
        span = [x.codigo for x in lines if a <= x.mes <= b]
        exact = len({x for x in span if x is not None})
        assert r.filas == len(span) and abs(r.items_aprox - exact) <= 1 + 0.05 * exact


def test_jobs_wait_for_their_order(spark, scratch):
    at = datetime(2024, 1, 1)
    orders = spark.createDataFrame([(1, "a", "t"), (2, "b", "t"), (3, "c", "t")], "id long, code string, title string")
    jobs = spark.createDataFrame(
        [(1, at, None, 5), (1, at, at, None), (2, at, at, 7), (9, at, at, 1), (None, at, at, 1)],
        "fk_work_order long, reported_at timestamp_ntz, closed_at timestamp_ntz, downtime_minutes int")

    def run():
        streams = [spark.readStream.schema(t.schema).parquet(f"{scratch}/{n}") for n, t in
                   (("orders", orders), ("jobs", jobs))]
        follow_work_orders(*streams, f"{scratch}/store", f"{scratch}/checkpoint")
        return {r.id: (r.trabajos, r.abiertos, r.minutos_parada, r.ultimo_cierre)
                for r in work_order_progress(spark, f"{scratch}/store").collect()}

    jobs.write.parquet(f"{scratch}/jobs")
    orders.where("id = 1").write.parquet(f"{scratch}/orders")
    assert run() == {1: (2, 1, 5, at)}
    orders.where("id > 1").write.mode("append").parquet(f"{scratch}/orders")
    jobs.where("fk_work_order = 2").write.mode("append").parquet(f"{scratch}/jobs")
    for _ in range(2):
        assert run() == {1: (2, 1, 5, at), 2: (2, 0, 14, at), 3: (0, 0, 0, None)}
