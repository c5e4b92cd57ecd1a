"""Display labels: currency amounts and day-first dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def currency_label(amount: str | Column, symbol: str = "Bs") -> Column:
    """``Bs1,234.50``: half-up to 2 decimals, comma thousands separators;
    negatives read ``-Bs1,234.50``. NULL stays NULL."""
    rounded = F.round(_col(amount), 2)
    body = F.format_number(F.abs(rounded), 2)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(rounded.isNotNull(), F.concat(sign, F.lit(symbol), body))


def date_label(date_col: str | Column) -> Column:
    """``dd/MM/yyyy`` of a date."""
    return F.date_format(_col(date_col), "dd/MM/yyyy")
