"""Ledger grids: the table view in insertion order, header sorts, pages and
display labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.labels import currency_label, date_label
from stockflow.functions.parsing import amount, day_first_date
from stockflow.operators.ordering import with_positions


def sort_order(spec: Sequence[tuple[str, bool]], tie_break: str | None = "id") -> list[Column]:
    """Sort columns from ``(column, ascending)`` pairs, NULLs last, with a
    final tie-break so that every order is total."""
    order = [F.asc_nulls_last(c) if asc else F.desc_nulls_last(c) for c, asc in spec]
    if tie_break and tie_break not in [c for c, _ in spec]:
        order.append(F.asc(tie_break))
    return order


def list_ledger(ledger: DataFrame) -> DataFrame:
    """Every row in insertion (id) order with its 1-based position."""
    return with_positions(ledger, [F.asc("id")])


def sort_columns(ledger: DataFrame, spec: Sequence[tuple[str, bool]]) -> DataFrame:
    """Caller-chosen sort; positions follow it, ties broken by id."""
    return with_positions(ledger, sort_order(spec))


def page_rows(ledger: DataFrame, spec: Sequence[tuple[str, bool]], page: int,
              size: int = 15) -> DataFrame:
    """Page ``page`` (0-based) of ``size`` rows in the given order. Each task
    keeps only its best ``(page + 1) * size`` rows before the merge.

    For a single-column order on a non-NULL key (the table view's id order)
    the page's key bound is found first from that column alone; the full
    rows are then read only up to the bound, a filter Parquet statistics can
    use to skip whole row groups."""
    order = sort_order(spec)
    wanted = (page + 1) * size
    if len(spec) == 1 and len(order) == 1:
        key, ascending = spec[0]
        edge = ledger.select(key).where(F.col(key).isNotNull()).orderBy(*order).limit(wanted)
        stats = edge.agg((F.max if ascending else F.min)(key).alias("b"),
                         F.count(F.lit(1)).alias("n")).first()
        bound = stats["b"]
        if bound is not None and stats["n"] == wanted:
            ledger = ledger.where(F.col(key) <= bound if ascending else F.col(key) >= bound)
    rows = ledger.orderBy(*order).offset(page * size).limit(size)
    pos = F.row_number().over(Window.orderBy(*order)) + F.lit(page * size)
    return rows.withColumn("posicion", pos.cast("long"))


def report_labels(ledger: DataFrame, amount_col: str = "total",
                  date_col: str = "fecha_salida", line_col: str = "linea",
                  currency: str = "Bs") -> DataFrame:
    """Display labels per row: amount as ``Bs1,234.50``, the date as
    ``dd/MM/yyyy`` and the line name in capitals."""
    return ledger.select(
        "id",
        currency_label(amount(amount_col, "decimal(38,8)"), currency).alias("total_label"),
        date_label(day_first_date(date_col)).alias("fecha_label"),
        F.upper(F.col(line_col)).alias("linea_label"))
