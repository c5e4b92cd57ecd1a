"""Report files keep every value, and the consumption reports go out together."""

from __future__ import annotations

import pytest

from stockflow.plans import consumption as C


def test_empty_reports_are_listed(spark, sf0001, scratch):
    empty = spark.read.parquet(f"{sf0001}/salidas.parquet").limit(0)
    empty.write.parquet(f"{scratch}/salidas.parquet")
    got = C.publish_reports(spark, scratch, f"{scratch}/out").collect()
    assert [(r.filas, r.total) for r in got] == [(0, 0.0)] * 4
