"""Consumption analytics over the issues ledger: rotation, time between
issues and projected annual demand.

All operators take the output of :func:`issue_movements` (or any frame with
the same columns) so that one scan of the ledger, with the scope pushed down
to Parquet, feeds every analysis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.exact import ceil_ratio, round_half_even_ratio
from stockflow.functions.parsing import quantity, strict_date
from stockflow.functions.text import short_label
from stockflow.operators.filters import (
    CHEMICALS_PREFIX,
    MAINTENANCE_DIVISION,
    filter_family_division,
)
from stockflow.operators.ordering import scalar
from stockflow.session import ensure_checkpoint_dir

DAYS_PER_YEAR = 365


def issue_movements(salidas: DataFrame, prefix: str | None = CHEMICALS_PREFIX,
                    gerencia: str | None = MAINTENANCE_DIVISION) -> DataFrame:
    """Scoped issue lines with the strict date and the quantity read.

    Columns: ``id, codigo, item, linea, fecha (date or NULL), qty (decimal)``.
    ``prefix``/``gerencia`` of ``None`` disable the scope.
    """
    df = salidas
    if prefix is not None and gerencia is not None:
        df = filter_family_division(df, prefix, gerencia)
    return df.select(
        "id", "codigo", "item", "linea",
        strict_date("fecha_salida").alias("fecha"),
        quantity("cantidad").alias("qty"),
    )


def dated(movements: DataFrame) -> DataFrame:
    """Rows with a code and a date."""
    return movements.where(F.col("codigo").isNotNull() & F.col("fecha").isNotNull())


# --- rotation ---------------------------------------------------------------

def item_rotation(movements: DataFrame) -> DataFrame:
    """Per ``(codigo, item)``: issue rows and total quantity, most frequent
    first. Dates are not checked; NULL keys form no group."""
    return (movements.where(F.col("codigo").isNotNull() & F.col("item").isNotNull())
            .groupBy("codigo", "item")
            .agg(F.count(F.lit(1)).alias("frecuencia_salidas"),
                 F.sum("qty").cast("double").alias("cantidad_total"))
            .orderBy(F.desc("frecuencia_salidas"), "codigo", "item"))


def top_rotation(rotation: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequently issued items with their 1-based rank."""
    top = rotation.orderBy(F.desc("frecuencia_salidas"), "codigo", "item").limit(k)
    rank = Window.orderBy(F.desc("frecuencia_salidas"), "codigo", "item")
    return top.select(F.row_number().over(rank).alias("puesto"), "codigo", "item",
                      "frecuencia_salidas", "cantidad_total")


# --- time between issues -----------------------------------------------------

def issue_gaps(movements: DataFrame, partition: Sequence[str] = ("codigo",),
               date_col: str = "fecha", id_col: str = "id",
               name: str = "dias_transcurridos") -> DataFrame:
    """Days since the previous issue of the same ``partition`` key, rows in
    date then id order: NULL for the first row, 0 for a same-day repeat.

    No window runs over the rows themselves, so one very busy code never
    lands in a single task: the first id of each (key, day) is found with a
    partial aggregate, the previous day comes from a window over the
    key's distinct days only (bounded by the calendar), and the result is
    joined back on (key, day).
    """
    keys = list(partition)
    rows = movements.where(F.col(date_col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    days = rows.groupBy(*keys, date_col).agg(F.min(id_col).alias("_first_id"))
    previous = Window.partitionBy(*keys).orderBy(date_col)
    days = days.withColumn("_prev_day", F.lag(date_col).over(previous))
    joined = rows.join(days, keys + [date_col], "inner")
    gap = F.when(F.col(id_col) == F.col("_first_id"),
                 F.datediff(F.col(date_col), F.col("_prev_day"))).otherwise(F.lit(0))
    return joined.withColumn(name, gap.cast("int")).drop("_first_id", "_prev_day")


def issue_gaps_by_line(movements: DataFrame, line_col: str = "linea") -> DataFrame:
    """:func:`issue_gaps` isolated per transport line: the previous issue is
    looked up within the same (line, code) only."""
    rows = movements.where(F.col(line_col).isNotNull())
    if line_col != "linea":
        rows = rows.withColumn("linea", F.col(line_col))
    return issue_gaps(rows, partition=("linea", "codigo"))


def mean_gap(gaps: DataFrame, keys: Sequence[str], count_name: str,
             mean_name: str, gap_col: str = "dias_transcurridos",
             min_issues: int = 2) -> DataFrame:
    """Per group: row count and the mean of non-NULL gaps, half-even at one
    decimal on the exact mean; groups under ``min_issues`` rows or with a
    NULL key are dropped."""
    rows = gaps
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(gap_col).alias("_sum"),
        F.count(gap_col).alias("_n"))
    agg = agg.where(F.col(count_name) >= min_issues)
    tenths = round_half_even_ratio(F.col("_sum") * 10, F.col("_n"), scale=0)
    mean = F.when(F.col("_n") > 0, tenths / F.lit(10.0))
    return agg.select(*keys, count_name, mean.cast("double").alias(mean_name))


def mtbo_by_item(movements: DataFrame, min_issues: int = 2) -> DataFrame:
    """Mean time between issues per ``(codigo, item)``, fastest first. Gaps
    are taken per code, so a renamed item keeps the gap to its code's
    previous row."""
    gaps = issue_gaps(dated(movements))
    return (mean_gap(gaps, ["codigo", "item"], "total_veces_solicitado",
                     "promedio_dias_entre_salidas", min_issues=min_issues)
            .orderBy("promedio_dias_entre_salidas", "codigo", "item"))


def mtbo_by_line(movements: DataFrame, line_col: str = "linea",
                 min_issues: int = 2) -> DataFrame:
    """Mean time between issues per line and item, each line isolated."""
    gaps = issue_gaps_by_line(dated(movements), line_col)
    return (mean_gap(gaps, ["linea", "codigo", "item"], "total_salidas", "promedio_dias",
                     min_issues=min_issues)
            .orderBy("linea", "promedio_dias", "codigo", "item"))


def top_fastest_per_line(mtbo: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the shortest mean gap on each line."""
    rank = Window.partitionBy("linea").orderBy("promedio_dias", "codigo", "item")
    return (mtbo.withColumn("puesto", F.row_number().over(rank))
            .where(F.col("puesto") <= k)
            .select("linea", "puesto", "codigo", "item", "total_salidas", "promedio_dias"))


def gap_quantiles(gaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the gaps per code; the
    sketch merges map-side, so a busy code costs no more than a quiet one."""
    g = F.col("dias_transcurridos")
    q = F.percentile_approx(g, [0.5, 0.9], accuracy)
    return (gaps.where(g.isNotNull()).groupBy("codigo")
            .agg(F.count(g).alias("n_gaps"), q.alias("_q"))
            .select("codigo", "n_gaps",
                    F.col("_q")[0].cast("int").alias("mediana_dias"),
                    F.col("_q")[1].cast("int").alias("p90_dias")))


# --- observation window and demand --------------------------------------------

def observation_window(movements: DataFrame) -> DataFrame:
    """First and last dated row and the window length ``max - min + 1``; no
    row when nothing is dated. Rows with a NULL item still count."""
    agg = dated(movements).agg(F.min("fecha").alias("fecha_min"),
                               F.max("fecha").alias("fecha_max"))
    return (agg.where(F.col("fecha_min").isNotNull())
            .select("fecha_min", "fecha_max",
                    (F.datediff("fecha_max", "fecha_min") + 1).cast("int").alias("dias_periodo")))


def window_days(movements: DataFrame) -> int | None:
    """The observation window length as a number (one aggregated row)."""
    return scalar(observation_window(movements), "dias_periodo")


def _consumption(rows: DataFrame, keys: Sequence[str], days: int | None
                 ) -> tuple[DataFrame, int]:
    """Consumption per ``keys`` and the window's days, from one reading of the
    rows: groups with a NULL key count for the window only."""
    ensure_checkpoint_dir(rows.sparkSession)
    totals = rows.groupBy(*keys).agg(F.sum("qty").alias("_consumo"), F.min("fecha").alias("fecha"),
                                     F.max("fecha").alias("_last")).checkpoint()
    if days is None:
        days = scalar(totals.agg((F.datediff(F.max("_last"), F.min("fecha")) + 1).alias("d")), "d")
    for k in keys:
        totals = totals.where(F.col(k).isNotNull())
    return totals, days or 1


def annual_demand(movements: DataFrame, days: int | None = None) -> DataFrame:
    """Per ``(codigo, item)``: period consumption and the yearly need
    ``consumption / days * 365`` rounded half to even on the exact value.

    One window (``days``) serves all items; it is measured over every dated
    row, NULL descriptions included, before those rows are dropped."""
    return demand_and_window(movements, days)[0]


def demand_and_window(movements: DataFrame, days: int | None = None) -> tuple[DataFrame, int]:
    """:func:`annual_demand` and the days of its window."""
    cons, days = _consumption(dated(movements), ["codigo", "item"], days)
    need = round_half_even_ratio(F.col("_consumo") * DAYS_PER_YEAR, F.lit(days))
    return cons.select("codigo", "item",
                       F.col("_consumo").cast("double").alias("consumo_periodo"),
                       need.alias("necesidad_anual"),
                       F.col("_consumo").alias("consumo_exacto")), days


def annual_demand_by_line(movements: DataFrame, days: int | None = None,
                          line_col: str = "linea") -> DataFrame:
    """Yearly need per line and item, rounded up on the exact value; one
    window over all lines' rows together."""
    rows = dated(movements).where(F.col(line_col).isNotNull())
    if line_col != "linea":
        rows = rows.withColumn("linea", F.col(line_col))
    cons, days = _consumption(rows, ["linea", "codigo", "item"], days)
    need = ceil_ratio(F.col("_consumo") * DAYS_PER_YEAR, F.lit(days))
    return cons.select("linea", "codigo", "item",
                       F.col("_consumo").cast("double").alias("consumo_periodo"),
                       need.alias("necesidad_anual"))


def top_annual_demand(demand: DataFrame, k: int = 20, width: int = 45) -> DataFrame:
    """The ``k`` largest yearly needs with a chart label of ``width`` characters."""
    order = [F.desc("necesidad_anual"), F.asc("codigo"), F.asc("item")]
    top = demand.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("puesto"),
                      "codigo", "item", short_label("item", width).alias("item_corto"),
                      "consumo_periodo", "necesidad_anual")
