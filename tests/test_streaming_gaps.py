"""Gaps kept by a stream equal those of the whole ledger."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockflow.operators.consumption import issue_movements, mtbo_by_item
from stockflow.streaming.gaps import current_mtbo, follow_issue_gaps


def test_gaps_after_late_lines_and_restarts(spark, sf001, tmp_path):
    ledger = spark.read.parquet(f"{sf001}/salidas.parquet")
    landing, store, checkpoint = (str(tmp_path / x) for x in ("landing", "store", "checkpoint"))
    # Lots drawn by hash: each brings days before, between and after those seen.
    lot = F.pmod(F.xxhash64("id"), F.lit(3))
    for number in (0, 1, 2, None):
        if number is not None:
            ledger.where(lot == number).write.mode("append").parquet(landing)
        lines = spark.readStream.schema(ledger.schema).parquet(landing)
        follow_issue_gaps(lines, store, checkpoint)
        seen = ledger.where(lot <= number) if number is not None else ledger
        if number != 1:
            expected = [tuple(r) for r in mtbo_by_item(issue_movements(seen)).collect()]
            assert expected
            assert [tuple(r) for r in current_mtbo(spark, store).collect()] == expected
