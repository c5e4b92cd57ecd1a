"""Dashboard panels over the receipts and issues ledgers.

The panels share one filter set, by default the sample selection of the
dashboards: one chemical item over calendar year 2024. Pass another
:class:`~stockflow.operators.filters.ItemFilter` to chart something else.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import dashboard as D
from stockflow.operators import summaries
from stockflow.operators.filters import ItemFilter
from stockflow.operators.summaries import read_summary, update_item_sketches, update_summary
from stockflow.schemas import ISSUES, RECEIPTS
from stockflow.session import run_folder
from stockflow.sources.tables import ledger

# Sample selection of the dashboards: item 6-06-00017 during 2024.
SAMPLE_SELECTION = ItemFilter(codigo="6-06-00017", start=date(2024, 1, 1),
                              end=date(2024, 12, 31))
# Sample description of the issues dashboard's item card.
SAMPLE_ISSUE_DESCRIPTION = "Desengrasante dielectrico en aerosol 400 ml"


def _filtered(spark, data_dir, kind, flt):
    return D.filtered(ledger(spark, data_dir, kind), kind, flt)


def receipts_kpis(spark: SparkSession, data_dir: str,
                  flt: ItemFilter = SAMPLE_SELECTION) -> DataFrame:
    """Received quantity and peak unit price of the selection."""
    return D.movement_kpis(_filtered(spark, data_dir, "ingresos", flt))


def issues_kpis(spark: SparkSession, data_dir: str,
                flt: ItemFilter = SAMPLE_SELECTION) -> DataFrame:
    """Issued quantity and peak unit price of the selection."""
    return D.movement_kpis(_filtered(spark, data_dir, "salidas", flt))


def unified_kpis(spark: SparkSession, data_dir: str,
                 flt: ItemFilter = SAMPLE_SELECTION) -> DataFrame:
    """Both ledgers' totals and peak prices for one filter set."""
    return D.unified_kpis(_filtered(spark, data_dir, "ingresos", flt),
                          _filtered(spark, data_dir, "salidas", flt))


def receipts_series(spark: SparkSession, data_dir: str,
                    flt: ItemFilter = SAMPLE_SELECTION) -> DataFrame:
    """Dated receipt quantities, one point per receipt row."""
    return D.receipts_series(_filtered(spark, data_dir, "ingresos", flt))


def receipts_share_by_item(spark: SparkSession, data_dir: str,
                           flt: ItemFilter = SAMPLE_SELECTION) -> DataFrame:
    """Received quantity per description and its share (pie, treemap)."""
    return D.share_by(_filtered(spark, data_dir, "ingresos", flt), "item")


def receipts_by_date_item(spark: SparkSession, data_dir: str,
                          flt: ItemFilter = SAMPLE_SELECTION) -> DataFrame:
    """Received quantity per date and description (stacked bars)."""
    return D.receipts_by_date_item(_filtered(spark, data_dir, "ingresos", flt))


def monthly_issues_by_location(spark: SparkSession, data_dir: str,
                               flt: ItemFilter = SAMPLE_SELECTION) -> DataFrame:
    """Issued quantity per month and store location."""
    return D.monthly_issues_by_location(_filtered(spark, data_dir, "salidas", flt))


def issues_share_by_location(spark: SparkSession, data_dir: str,
                             flt: ItemFilter = SAMPLE_SELECTION) -> DataFrame:
    """Issued quantity per store location and its share."""
    return D.issues_share_by_location(_filtered(spark, data_dir, "salidas", flt))


def receipts_item_card(spark: SparkSession, data_dir: str,
                       codigo: str | None = SAMPLE_SELECTION.codigo,
                       item: str | None = None) -> DataFrame:
    """Code, description and budget line of the first matching receipt."""
    return D.item_card(ledger(spark, data_dir, "ingresos"), codigo, item)


def issues_item_card(spark: SparkSession, data_dir: str, codigo: str | None = None,
                     item: str | None = SAMPLE_ISSUE_DESCRIPTION) -> DataFrame:
    """Code, description and budget line of the first matching issue."""
    return D.item_card(ledger(spark, data_dir, "salidas"), codigo, item)


def unified_item_card(spark: SparkSession, data_dir: str,
                      flt: ItemFilter = SAMPLE_SELECTION) -> DataFrame:
    """First filtered receipt, else first filtered issue."""
    return D.unified_item_card(_filtered(spark, data_dir, "ingresos", flt),
                               _filtered(spark, data_dir, "salidas", flt))


def distinct_options(spark: SparkSession, data_dir: str, column: str = "codigo") -> DataFrame:
    """Values offered by the issues dashboard's picker (NULL kept)."""
    return D.distinct_options(ledger(spark, data_dir, "salidas"), column)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last issue date, for the date picker."""
    return D.date_bounds(ledger(spark, data_dir, "salidas"), "salidas")


def unified_options(spark: SparkSession, data_dir: str, column: str = "item") -> DataFrame:
    """Descriptions offered by the combined dashboard (either ledger)."""
    return D.unified_options(ledger(spark, data_dir, "ingresos"),
                             ledger(spark, data_dir, "salidas"), column)


def unified_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest movement date across both ledgers."""
    return D.unified_date_bounds(ledger(spark, data_dir, "ingresos"),
                                 ledger(spark, data_dir, "salidas"))


def dashboard_summary(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Totals of both ledgers for every choice of item, store and month, from a
    summary stored at ``path``. If there is one, only newer rows are added."""
    path = path or run_folder(spark, "dashboard_summary")
    for kind in (RECEIPTS, ISSUES):
        update_summary(ledger(spark, data_dir, kind.name), kind, path)
    return read_summary(spark, path)


def distinct_items_by_span(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Approximate number of items issued in every span of months, from monthly
    sketches stored at ``path``."""
    path = path or run_folder(spark, "item_sketches")
    update_item_sketches(ledger(spark, data_dir, "salidas"), path)
    return summaries.distinct_items_by_span(spark, path)
