"""Ledger grids and row filters: listing, sorting, paging, ad-hoc filters
and display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import browse as B
from stockflow.operators import filters as F_
from stockflow.operators.pages import index_pages, indexed_page, indexed_rows
from stockflow.session import run_folder
from stockflow.sources.tables import ledger

# Example grid filter: grease items in the central store, at least 10 units,
# issued in 2025.
GRID_EXAMPLE_FILTERS = [
    ("item", "contains", "grasa"),
    ("ubicacion", "=", "ALMACEN CENTRAL"),
    ("cantidad", ">=", 10),
    ("fecha_salida", "date_prefix", "2025"),
]


def list_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole issues ledger in insertion order with positions."""
    return B.list_ledger(ledger(spark, data_dir, "salidas"))


def sort_columns(spark: SparkSession, data_dir: str,
                 spec: tuple[tuple[str, bool], ...] = (("proveedor", True),)) -> DataFrame:
    """The receipts ledger sorted by a grid header (supplier by default)."""
    columns = ["id", *[c for c, _ in spec if c != "id"]]
    # Only these columns take part in the sort.
    return B.sort_columns(ledger(spark, data_dir, "ingresos").select(*columns), spec).select(
        *columns, "posicion")


def page_rows(spark: SparkSession, data_dir: str, page: int = 2,
              size: int = 15) -> DataFrame:
    """One page of the issues table view (0-based ``page``)."""
    return B.page_rows(ledger(spark, data_dir, "salidas"), [("id", True)], page, size)


def filter_columns(spark: SparkSession, data_dir: str,
                   filters=tuple(GRID_EXAMPLE_FILTERS)) -> DataFrame:
    """Issues rows passing every ad-hoc grid filter."""
    return F_.filter_columns(ledger(spark, data_dir, "salidas"), filters)


def filter_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Issues of one calendar year."""
    return F_.filter_year(ledger(spark, data_dir, "salidas"), "fecha_salida", year)


def filter_group_budget(spark: SparkSession, data_dir: str,
                        grupo: str | None = "INSUMOS QUIMICOS",
                        partida: str | None = "34110") -> DataFrame:
    """Issues of one item group and one budget line."""
    return F_.filter_group_budget(ledger(spark, data_dir, "salidas"), grupo, partida)


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels (amount, date, line) for every issue row."""
    return B.report_labels(ledger(spark, data_dir, "salidas"))


def last_page(spark: SparkSession, data_dir: str, size: int = 15, index: str | None = None) -> DataFrame:
    """The last page of the issues table view. The folder ``index`` keeps the row
    counts from which any page is found; only newer rows are added to it."""
    issues, index = ledger(spark, data_dir, "salidas"), index or run_folder(spark, "page_index")
    index_pages(issues, index)
    return indexed_page(issues, index, max(0, indexed_rows(spark, index) - 1) // size, size)
