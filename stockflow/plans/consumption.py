"""Consumption analyses of maintenance chemicals, end to end.

Each job reads the issues ledger from a warehouse folder, scopes it to the
chemical family issued to the maintenance division, and returns (and where a
report is part of the job, saves) one analysis.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.parsing import strict_date
from stockflow.operators import consumption as C
from stockflow.session import ensure_checkpoint_dir, run_folder
from stockflow.sources.reports import export_report
from stockflow.sources.tables import ledger


def scoped_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance chemical issue lines with date and quantity read."""
    return C.issue_movements(ledger(spark, data_dir, "salidas"))


def item_rotation_report(spark: SparkSession, data_dir: str,
    path: str | None = None) -> DataFrame:
    """Rank chemical items by issue count and quantity; save the full table."""
    result = C.item_rotation(scoped_issues(spark, data_dir))
    return export_report(result, path or f"{run_folder(spark, 'item_rotation')}/report")


def top_rotation_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most frequently issued chemical items."""
    return C.top_rotation(C.item_rotation(scoped_issues(spark, data_dir)), k=15)


def issue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous issue of the same code, per dated issue."""
    gaps = C.issue_gaps(C.dated(scoped_issues(spark, data_dir)))
    return gaps.select("id", "codigo", "item", F.col("fecha").alias("fecha_salida"),
                       "dias_transcurridos")


def mtbo_by_item_report(spark: SparkSession, data_dir: str,
    path: str | None = None) -> DataFrame:
    """Mean time between issues per item, fastest first; saved as a report."""
    result = C.mtbo_by_item(scoped_issues(spark, data_dir))
    return export_report(result, path or f"{run_folder(spark, 'mtbo_by_item')}/report")


def mtbo_by_line_report(spark: SparkSession, data_dir: str,
    path: str | None = None) -> DataFrame:
    """Mean time between issues per transport line and item; saved as a report."""
    result = C.mtbo_by_line(scoped_issues(spark, data_dir))
    return export_report(result, path or f"{run_folder(spark, 'mtbo_by_line')}/report")


def top_fastest_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest-moving chemical items of each line."""
    return C.top_fastest_per_line(C.mtbo_by_line(scoped_issues(spark, data_dir)), k=10)


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last dated chemical issue and the window length in days."""
    return C.observation_window(scoped_issues(spark, data_dir))


def annual_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected yearly need per chemical item (not saved)."""
    return C.annual_demand(scoped_issues(spark, data_dir)).drop("consumo_exacto")


def annual_demand_report(spark: SparkSession, data_dir: str,
    path: str | None = None) -> DataFrame:
    """Projected yearly need per chemical item, largest first; saved as a report.

    This answers "how many units of each chemical supply does maintenance
    need next year?"."""
    result = annual_demand(spark, data_dir).orderBy(
        F.desc("necesidad_anual"), "codigo", "item")
    return export_report(result, path or f"{run_folder(spark, 'annual_demand')}/report")


def top_annual_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest yearly needs with short chart labels."""
    return C.top_annual_demand(annual_demand(spark, data_dir), k=20)


def annual_demand_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly need per line and item, rounded up."""
    return C.annual_demand_by_line(scoped_issues(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile gap of every code in the ledger."""
    salidas = ledger(spark, data_dir, "salidas")
    rows = salidas.select("id", "codigo", strict_date("fecha_salida").alias("fecha"))
    return C.gap_quantiles(C.issue_gaps(rows))


def publish_reports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the four consumption reports below ``path`` and list them.

    Returns each report's name, its rows, the total of its main column and
    where it lies. Every run writes to a folder of its own there and leaves
    earlier ones as they are, so readers never find half a report.
    """
    ensure_checkpoint_dir(spark)
    # The scope is a small part of the ledger, which is then read only once.
    movements = scoped_issues(spark, data_dir).checkpoint()
    demand = C.annual_demand(movements).drop("consumo_exacto")
    reports = [
        ("rotacion_quimicos_mantenimiento", C.item_rotation(movements), "cantidad_total"),
        ("frecuencia_salidas", C.mtbo_by_item(movements), "total_veces_solicitado"),
        ("frecuencia_por_linea", C.mtbo_by_line(movements), "total_salidas"),
        ("proyeccion_demanda_anual", demand.orderBy(F.desc("necesidad_anual"), "codigo", "item"),
         "consumo_periodo"),
    ]
    folder = path.rstrip("/") if path else run_folder(spark, "reports")
    run = uuid4().hex
    listed = []
    for name, rows, column in reports:
        target = f"{folder}/{run}/{name}"
        listed.append(export_report(rows, target).agg(
            F.lit(name).alias("reporte"), F.count(F.lit(1)).alias("filas"),
            F.coalesce(F.sum(column).cast("double"), F.lit(0.0)).alias("total"),
            F.lit(target).alias("ruta")))
    return reduce(DataFrame.union, listed)
