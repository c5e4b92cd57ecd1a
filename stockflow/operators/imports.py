"""Import of staged export rows into a ledger: user selection, new keys and
the typed view of a text ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.parsing import amount, day_first_date, nan_to_null, quantity
from stockflow.operators.ordering import with_running_total
from stockflow.schemas import MONEY, LedgerKind


def select_rows_for_import(staged: DataFrame, selection: DataFrame) -> DataFrame:
    """Staged rows whose ``(path, row_no)`` is in ``selection``; unknown
    pairs are ignored and an empty selection keeps nothing."""
    pairs = selection.select("path", "row_no").dropDuplicates()
    return staged.join(pairs, ["path", "row_no"], "left_semi")


def assign_row_ids(staged: DataFrame, start: int) -> DataFrame:
    """New keys above ``start`` that follow arrival, file and sheet-row order.

    A row's key is ``start + offset(file) + row_no``, where a file's offset
    is the total row span of the files that arrived before it. Only the
    per-file summary (one row per workbook) is ordered, so no task ever
    sorts the rows themselves, and a re-run gives every row the same key.
    Keys are unique and increasing; rows a file dropped (blank, totals)
    leave gaps."""
    files = staged.groupBy("path").agg(F.min("arrived").alias("_arrived"),
                                       F.max("row_no").cast("long").alias("_span"))
    order = [F.asc_nulls_first("_arrived"), F.asc("path")]
    offsets = with_running_total(files, order, "_span", "_through")
    offsets = offsets.select("path", (F.col("_through") - F.col("_span")).alias("_offset"))
    keyed = staged.join(offsets, "path")
    return keyed.withColumn("id", (F.lit(start) + F.col("_offset") + F.col("row_no"))
                            .cast("long")).drop("_offset")


def movement_year(kind: LedgerKind) -> F.Column:
    """The partition value of a ledger row: year of its movement date."""
    return F.year(day_first_date(kind.date_column)).cast("int")


def typed_ledger(ledger: DataFrame, kind: LedgerKind) -> DataFrame:
    """A text ledger with proper types: lenient dates, decimal quantity
    (invalid is 0) and amounts (invalid is NULL), ``nan`` text as NULL."""
    out = []
    for c in kind.columns:
        if c == "id":
            out.append(F.col("id"))
        elif c in kind.date_columns:
            out.append(day_first_date(c).alias(c))
        elif c == "cantidad":
            out.append(quantity(c, MONEY).alias(c))
        elif c in kind.money_columns:
            out.append(amount(c, MONEY).alias(c))
        else:
            out.append(nan_to_null(c).alias(c))
    return ledger.select(*out)
