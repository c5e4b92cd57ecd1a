"""Ledger quality: repeated imports, unreadable values and cheap distinct
counts over the whole ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.parsing import (
    day_first_date,
    is_blank_code,
    is_decimal,
    month_label,
    strict_date,
)
from stockflow.operators.dashboard import with_blank_location
from stockflow.schemas import LEDGERS


def copy_groups(ledger: DataFrame, *kept: str | Column, key: str = "id") -> DataFrame:
    """Groups of rows equal in every column but ``key`` (NULL equals NULL):
    the ``kept`` values, the row count and the smallest key.

    Rows are told apart by a SHA-256 digest, so only the digest and the kept
    values are shuffled. Grouping is a partial aggregate: a heavily repeated
    row costs one combined record per task."""
    # JSON leaves out NULL fields, which keeps them apart from empty texts.
    row = F.to_json(F.struct(*[c for c in ledger.columns if c != key]))
    return (ledger.groupBy(F.unhex(F.sha2(row, 256)).alias("_digest"), *kept)
            .agg(F.count(F.lit(1)).alias("copias"), F.min(key).alias("id_primero"))
            .drop("_digest"))


def duplicate_import_audit(ledger: DataFrame) -> DataFrame:
    """Issue lines imported more than once, one row per group of copies."""
    shown = ["codigo_salida", "codigo", "item", "fecha_salida", "cantidad"]
    groups = copy_groups(ledger, *shown).where(F.col("copias") >= 2)
    return groups.select("id_primero", "copias", *shown)


def ledger_quality(ledger: DataFrame, kind: str) -> DataFrame:
    """One row of data-quality counts for a text ledger.

    Rows of one copy group are equal apart from the key, so every count is
    taken from the copy groups, weighted by their size: one aggregation
    pass serves both the value checks and the repeat count."""
    date_col = LEDGERS[kind].date_column
    groups = copy_groups(
        ledger, strict_date(date_col).isNull().alias("sin_fecha_estricta"),
        day_first_date(date_col).isNull().alias("sin_fecha"),
        (~is_decimal("cantidad")).alias("cantidad_invalida"),
        is_blank_code("codigo").alias("codigo_vacio"))
    n = F.col("copias")

    def weighted(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), n).otherwise(0)), F.lit(0)).cast("long").alias(flag)

    return groups.agg(
        F.lit(kind).alias("ledger"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("filas"),
        weighted("sin_fecha_estricta"),
        weighted("sin_fecha"),
        weighted("cantidad_invalida"),
        weighted("codigo_vacio"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("copias"))


def ledger_quality_report(salidas: DataFrame, ingresos: DataFrame) -> DataFrame:
    """Quality counts of both ledgers, one row each."""
    return ledger_quality(salidas, "salidas").unionByName(ledger_quality(ingresos, "ingresos"))


def approx_distinct_items_by_month(ledger: DataFrame, kind: str = "salidas",
                                   rsd: float = 0.01) -> DataFrame:
    """Rows and approximately distinct item codes per month and location.

    HyperLogLog++ sketches merge map-side, so the cost does not depend on
    how many distinct codes a month holds."""
    rows = with_blank_location(ledger.select(
        month_label(day_first_date(LEDGERS[kind].date_column)).alias("mes"),
        "ubicacion", "codigo"))
    return (rows.where(F.col("mes").isNotNull()).groupBy("mes", "ubicacion")
            .agg(F.count(F.lit(1)).alias("filas"),
                 F.approx_count_distinct("codigo", rsd).alias("items_aprox")))
