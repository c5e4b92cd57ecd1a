"""Row filters of the dashboards, the analysis notebooks and the grids.

Unset parameters are left out of the plan while it is built, so Catalyst
only sees (and pushes to the scan) the predicates that apply.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.parsing import day_first_date, read_decimal

# The analyses' default scope: chemical supplies (family prefix) issued to
# the operations and maintenance division.
CHEMICALS_PREFIX = "6-06-"
MAINTENANCE_DIVISION = "GERENCIA DE OPERACION Y MANTENIMIENTO"


@dataclass(frozen=True)
class ItemFilter:
    """The dashboards' filter panel: item code, description and date range.

    ``None`` or ``''`` switches a test off; the date range applies only when
    both bounds are given, and includes the whole end day."""

    codigo: str | None = None
    item: str | None = None
    start: date | None = None
    end: date | None = None


def filter_family_division(df: DataFrame, prefix: str = CHEMICALS_PREFIX,
                           gerencia: str = MAINTENANCE_DIVISION) -> DataFrame:
    """Codes starting with ``prefix`` issued to exactly ``gerencia``."""
    return df.where(F.col("codigo").startswith(prefix) & (F.col("gerencia") == gerencia))


def filter_item(df: DataFrame, codigo: str | None = None,
                item: str | None = None) -> DataFrame:
    """Exact match on code AND description; unset tests pass everything."""
    if codigo:
        df = df.where(F.col("codigo") == codigo)
    if item:
        df = df.where(F.col("item") == item)
    return df


# Partition column of stored ledgers (year of the movement date).
YEAR_PARTITION = "anio"


def prune_years(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """On a ledger stored by movement year, keep only the partitions of the
    years ``start``..``end``: Spark cannot derive this from a predicate on
    the date itself. Other frames are returned unchanged."""
    if YEAR_PARTITION in df.columns and start is not None and end is not None:
        df = df.where(F.col(YEAR_PARTITION).between(start.year, end.year))
    return df


def filter_date_range(df: DataFrame, date_col: str, start: date | None,
                      end: date | None) -> DataFrame:
    """Inclusive range on a date column, applied only when both bounds are set."""
    if start is not None and end is not None:
        df = prune_years(df, start, end).where(F.col(date_col).between(F.lit(start), F.lit(end)))
    return df


def apply_item_filter(df: DataFrame, date_col: str, flt: ItemFilter) -> DataFrame:
    """The dashboards' filter: code and description, then the date range."""
    return filter_date_range(filter_item(df, flt.codigo, flt.item), date_col,
                             flt.start, flt.end)


def filter_year(df: DataFrame, text_date_col: str, year: int) -> DataFrame:
    """Rows whose leniently read date falls in calendar ``year``."""
    first, last = date(year, 1, 1), date(year, 12, 31)
    d = day_first_date(text_date_col)
    return prune_years(df, first, last).where(d.between(F.lit(first), F.lit(last)))


def filter_group_budget(df: DataFrame, grupo: str | None = None,
                        partida: str | None = None) -> DataFrame:
    """Optional exact equality on item group and budget line."""
    if grupo:
        df = df.where(F.col("grupo") == grupo)
    if partida:
        df = df.where(F.col("partida") == partida)
    return df


def filter_budget_codes(catalog: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Catalogue rows whose code, as text, is one of ``codes``."""
    return catalog.where(F.col("codigo").cast("string").isin(list(codes)))


# --- ad-hoc grid filters ---------------------------------------------------

def _predicate(column: str, op: str, value) -> Column:
    c = F.col(column)
    if op in ("=", "==", "equals"):
        return c == value
    if op in ("!=", "<>", "not_equals"):
        return c != value
    if op in ("<", "<=", ">", ">="):
        number = read_decimal(c)
        v = F.lit(str(value)).cast("decimal(28,8)")
        return {"<": number < v, "<=": number <= v, ">": number > v, ">=": number >= v}[op]
    if op == "contains":
        return F.lower(c).contains(str(value).lower())
    if op == "starts_with":
        return c.startswith(value)
    if op == "ends_with":
        return c.endswith(value)
    if op == "date_prefix":
        # A year or year-month prefix, matched on ISO or day-first text.
        return c.startswith(value) | c.endswith("/" + value)
    if op == "blank":
        return c.isNull() | (F.trim(c) == "") if value else c.isNotNull() & (F.trim(c) != "")
    raise ValueError(f"unknown filter operator: {op}")


def filter_columns(df: DataFrame, filters: Iterable[tuple[str, str, object]]) -> DataFrame:
    """AND of per-column filters ``(column, op, value)``.

    Operators: ``=``, ``!=``, ``<``, ``<=``, ``>``, ``>=`` (numbers read from
    text; unreadable values fail), ``contains`` (case-insensitive),
    ``starts_with``, ``ends_with``, ``date_prefix`` and ``blank``. A NULL cell
    fails every test except ``blank``.
    """
    predicates = [_predicate(c, op, v) for c, op, v in filters]
    if not predicates:
        return df
    return df.where(reduce(lambda a, b: a & b, predicates))
