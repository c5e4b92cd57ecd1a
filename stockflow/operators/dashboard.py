"""The movement dashboards: filtered totals, shares, series, item cards and
the values offered by the filter pickers.

Every panel is a lazy plan over the same filtered frame; the item code test
reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.parsing import amount, day_first_date, month_label, quantity
from stockflow.operators.filters import ItemFilter, apply_item_filter, filter_item, prune_years
from stockflow.operators.ordering import scalar
from stockflow.schemas import LEDGERS


def movements(ledger: DataFrame, kind: str) -> DataFrame:
    """Dashboard view of a text ledger: lenient date, quantity (invalid is
    0) and unit price/amount (invalid is NULL)."""
    date_col = LEDGERS[kind].date_column
    return ledger.select(
        "id", "codigo", "item", "partida", "ubicacion",
        day_first_date(date_col).alias("fecha"),
        quantity("cantidad").alias("qty"),
        amount("punitario").alias("punitario"),
        amount("total").alias("total"),
    )


def filtered(ledger: DataFrame, kind: str, flt: ItemFilter) -> DataFrame:
    """The rows one filter panel selects. The code/description tests run on
    the stored text, before any parsing, so they are pushed to the scan."""
    pre = prune_years(filter_item(ledger, flt.codigo, flt.item), flt.start, flt.end)
    return apply_item_filter(movements(pre, kind), "fecha",
                             ItemFilter(start=flt.start, end=flt.end))


def movement_kpis(rows: DataFrame) -> DataFrame:
    """One row: total quantity and peak unit price; 0 when nothing matches."""
    return rows.agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("suma_cantidad"),
        F.coalesce(F.max("punitario"), F.lit(0)).cast("double").alias("punitario_maximo"))


def unified_kpis(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Both ledgers' totals and peak prices side by side, in one aggregate
    over a tagged union (the ledgers are never joined)."""
    tagged = (receipts.select(F.lit("i").alias("_side"), "qty", "punitario")
              .unionByName(issues.select(F.lit("s").alias("_side"), "qty", "punitario")))

    def side(tag, col, fn):
        return F.coalesce(fn(F.when(F.col("_side") == tag, F.col(col))), F.lit(0)).cast("double")

    return tagged.agg(side("i", "qty", F.sum).alias("ingresos_cantidad"),
                      side("i", "punitario", F.max).alias("ingresos_punitario_max"),
                      side("s", "qty", F.sum).alias("salidas_cantidad"),
                      side("s", "punitario", F.max).alias("salidas_punitario_max"))


def receipts_series(rows: DataFrame) -> DataFrame:
    """One point per receipt row: id, date, description, quantity."""
    return rows.select("id", F.col("fecha").alias("fecha_ingreso"), "item",
                       F.col("qty").cast("double").alias("cantidad"))


def _with_share(grouped: DataFrame) -> DataFrame:
    # The total is one aggregated number; it is folded in as a literal.
    total = scalar(grouped.agg(F.sum("_q").alias("t")), "t")
    share = F.lit(None).cast("double") if not total else (
        F.col("_q").cast("double") / F.lit(float(total)))
    return grouped.withColumn("participacion", share)


def share_by(rows: DataFrame, key: str) -> DataFrame:
    """Quantity per ``key`` value (NULL keys left out) and its share of the
    total of the output rows; the share is NULL when that total is 0."""
    grouped = (rows.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.sum("qty").alias("_q")))
    out = _with_share(grouped)
    return out.select(key, F.col("_q").cast("double").alias("cantidad"), "participacion")


def receipts_by_date_item(rows: DataFrame) -> DataFrame:
    """Quantity per date and description: the heights of stacked bars."""
    return (rows.where(F.col("item").isNotNull() & F.col("fecha").isNotNull())
            .groupBy(F.col("fecha").alias("fecha_ingreso"), "item")
            .agg(F.sum("qty").cast("double").alias("cantidad")))


def with_blank_location(rows: DataFrame) -> DataFrame:
    """Location-less issues are grouped under ``''``."""
    return rows.withColumn("ubicacion", F.coalesce(F.col("ubicacion"), F.lit("")))


def monthly_issues_by_location(rows: DataFrame) -> DataFrame:
    """Quantity per ``(yyyy-MM, location)``; empty months are not filled."""
    dated_rows = with_blank_location(rows).where(F.col("fecha").isNotNull())
    return (dated_rows.groupBy(month_label("fecha").alias("mes"), "ubicacion")
            .agg(F.sum("qty").cast("double").alias("cantidad")))


def issues_share_by_location(rows: DataFrame) -> DataFrame:
    """Quantity per location over dated rows and its share of the total."""
    dated_rows = with_blank_location(rows).where(F.col("fecha").isNotNull())
    return share_by(dated_rows, "ubicacion")


def item_card(ledger: DataFrame, codigo: str | None = None,
              item: str | None = None) -> DataFrame:
    """Code, description and budget line of the first (lowest id) matching
    row. The code, when given, is the only test; dates are ignored."""
    if codigo:
        rows = ledger.where(F.col("codigo") == codigo)
    elif item:
        rows = ledger.where(F.col("item") == item)
    else:
        rows = ledger
    return rows.orderBy("id").limit(1).select("codigo", "item", "partida")


def unified_item_card(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """First filtered receipt, else the first filtered issue, with its source."""
    tagged = (receipts.select(F.lit(0).alias("_p"), F.lit("ingresos").alias("fuente"),
                              "id", "codigo", "item", "partida")
              .unionByName(issues.select(F.lit(1).alias("_p"), F.lit("salidas").alias("fuente"),
                                         "id", "codigo", "item", "partida")))
    return tagged.orderBy("_p", "id").limit(1).select("fuente", "codigo", "item", "partida")


def distinct_options(ledger: DataFrame, column: str) -> DataFrame:
    """Distinct stored values of one column, NULL kept."""
    return ledger.select(column).distinct()


def date_bounds(ledger: DataFrame, kind: str) -> DataFrame:
    """First and last leniently read movement date (NULLs if none)."""
    d = day_first_date(LEDGERS[kind].date_column)
    return ledger.agg(F.min(d).alias("fecha_min"), F.max(d).alias("fecha_max"))


def unified_options(receipts: DataFrame, issues: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` found in either ledger."""
    return (receipts.select(column).unionByName(issues.select(column))
            .where(F.col(column).isNotNull()).distinct())


def unified_date_bounds(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Earliest and latest movement date across both ledgers."""
    dates = (receipts.select(day_first_date(LEDGERS["ingresos"].date_column).alias("d"))
             .unionByName(issues.select(day_first_date(LEDGERS["salidas"].date_column).alias("d"))))
    return dates.agg(F.min("d").alias("fecha_min"), F.max("d").alias("fecha_max"))
