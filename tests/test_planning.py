"""Supply planning against DuckDB reference SQL and small cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def _demand(spark, needs):
    # Invented yearly needs per item code.
    rows = [(f"C{i}", "x", float(n), int(n)) for i, n in enumerate(needs)]
    return spark.createDataFrame(rows, "codigo string, item string, consumo_periodo double, "
                                       "necesidad_anual long")


def test_bucketed_and_single_window_paths_agree(spark):
    from stockflow.operators.ordering import with_positions, with_running_total
    needs = [(i * 37) % 101 for i in range(300)]
    demand = _demand(spark, needs).select("codigo", "necesidad_anual")
    order = [F.desc("necesidad_anual"), F.asc("codigo")]
    small = with_running_total(demand, order, "necesidad_anual", "t", "p").orderBy("p").collect()
    spread = with_running_total(demand, order, "necesidad_anual", "t", "p", buckets=7).orderBy("p").collect()
    assert [tuple(r) for r in small] == [tuple(r) for r in spread]
    a = with_positions(demand, order).orderBy("posicion").collect()
    b = with_positions(demand, order, buckets=5).orderBy("posicion").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
