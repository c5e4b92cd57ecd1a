"""Small cases worked out by hand."""

from __future__ import annotations

import datetime

from stockflow.operators import browse
from stockflow.operators.dashboard import movement_kpis, share_by
from stockflow.schemas import RECEIPTS


def receipts(spark, rows):
    names = RECEIPTS.columns
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows],
                                 RECEIPTS.text_schema())


def test_order_with_ties_and_missing_values(spark):
    table = receipts(spark, [{"id": i, "item": x} for i, x in
                             [(5, "b"), (1, None), (4, "b"), (2, "a"), (3, None)]])
    got = browse.sort_columns(table, [("item", True)]).collect()
    assert [(r.posicion, r.id) for r in got] == [(1, 2), (2, 4), (3, 5), (4, 1), (5, 3)]
    listed = browse.list_ledger(table)
    assert [(r.posicion, r.id) for r in listed.collect()] == [(i, i) for i in range(1, 6)]


def test_large_numbers_are_readable(spark):
    from stockflow.functions.parsing import is_decimal, read_decimal

    texts = ["1e25", "1" + "0" * 20, " 2.5 ", "1,5", "nan", "", None, "99999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(is_decimal("t"), read_decimal("t").isNotNull()).collect()
    assert [r[0] for r in got] == [True, True, True, False, False, False, False, True]
    assert [r[1] for r in got] == [False, False, True, False, False, False, False, True]
