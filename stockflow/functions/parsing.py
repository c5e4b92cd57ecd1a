"""Reading the ledgers' dirty text as dates and numbers.

Every parser is a JVM expression: a regular expression gates the exact text
shape, then a ``try_`` conversion rejects impossible values (31 February, an
overflowing number) as NULL instead of failing the query under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Analysis quantities keep 8 decimals so sums stay exact for any realistic
# ledger text; the typed ledger stores the 4-decimal MONEY type.
ANALYSIS_DECIMAL = "decimal(28,8)"

# Day/month/four-digit year and nothing else.
STRICT_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Day-first date with an optional "H:mm" or "H:mm:ss" time.
DAY_FIRST_WITH_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
# ISO date with an optional "HH:mm:ss" time.
ISO_WITH_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# A finite decimal written with ASCII digits: sign, point and exponent allowed.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """``d/M/yyyy`` only, a real calendar date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(STRICT_DAY_FIRST), F.try_to_date(c, "d/M/yyyy"))


def day_first_date(c: str | Column) -> Column:
    """Lenient dashboard reading: trimmed ``d/M/yyyy[ H:mm[:ss]]`` or
    ``yyyy-MM-dd[ HH:mm:ss]``, keeping the day; anything else is NULL."""
    t = F.trim(_col(c))
    day_first = F.when(t.rlike(DAY_FIRST_WITH_TIME),
                       F.try_to_timestamp(t, F.lit("d/M/yyyy[ H:mm[:ss]]")))
    iso = F.when(t.rlike(ISO_WITH_TIME),
                 F.try_to_timestamp(t, F.lit("yyyy-MM-dd[ HH:mm:ss]")))
    return F.coalesce(day_first, iso).cast("date")


def is_decimal(c: str | Column) -> Column:
    """Whether trimmed text is a finite decimal, of any size; false for NULL."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_TEXT), F.lit(False))


def read_decimal(c: str | Column, dtype: str = ANALYSIS_DECIMAL) -> Column:
    """Trimmed text read as a finite decimal, else NULL (``nan``, ``inf``,
    decimal commas and non-ASCII digits included). So is a number that
    ``dtype`` can't hold, by default one of 20 digits before the point or more."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))


def quantity(c: str | Column, dtype: str = ANALYSIS_DECIMAL) -> Column:
    """Quantity rule: a readable decimal, otherwise 0."""
    return F.coalesce(read_decimal(c, dtype), F.lit(0).cast(dtype))


def amount(c: str | Column, dtype: str = ANALYSIS_DECIMAL) -> Column:
    """Money rule: a readable decimal, otherwise NULL."""
    return read_decimal(c, dtype)


def nan_to_null(c: str | Column) -> Column:
    """The text ``nan`` left behind by spreadsheet exports becomes NULL."""
    c = _col(c)
    return F.when(c != F.lit("nan"), c)


def is_blank_code(c: str | Column) -> Column:
    """A code that is NULL, blank or the ``nan`` token."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "") | (c == "nan")


def month_label(date_col: str | Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(date_col), "yyyy-MM")
