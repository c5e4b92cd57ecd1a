"""Small stored summaries that answer questions about whole ledgers.

Rows get higher keys as they are imported, whatever their dates. So a summary
remembers the highest key it has seen, and an update reads only rows above it.
Updates add to the stored rows, and reading them merges what belongs together.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stockflow.functions.parsing import amount, day_first_date, month_label, quantity
from stockflow.schemas import LedgerKind

DIMENSIONS = ("codigo", "ubicacion", "mes")
TOTAL = "decimal(38,8)"
_PARTS = (f"ledger string, codigo string, ubicacion string, mes string, filas long, cantidad {TOTAL}, "
          f"punitario_maximo {TOTAL}, ultimo long")
_SKETCHES = "mes string, filas long, items binary, ultimo long"
#: The standard error of distinct counts is 1.04 / sqrt(2 ** this), 0.6 %.
SKETCH_BITS = 15


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:       # nothing is stored yet
        return spark.createDataFrame([], schema)


def _new_rows(ledger: DataFrame, stored: DataFrame) -> DataFrame:
    last = stored.agg(F.max("ultimo")).first()[0]
    return ledger if last is None else ledger.where(F.col("id") > last)


def update_summary(ledger: DataFrame, kind: LedgerKind, path: str) -> None:
    """Add the ledger's new rows to the summary at ``path``, which may hold both
    ledgers: one row per code, store and month that they occur with."""
    stored = _stored(ledger.sparkSession, path, _PARTS).where(F.col("ledger") == kind.name)
    rows = _new_rows(ledger, stored).select(
        F.lit(kind.name).alias("ledger"), "codigo", F.coalesce("ubicacion", F.lit("")).alias("ubicacion"),
        month_label(day_first_date(kind.date_column)).alias("mes"), "id",
        quantity("cantidad").alias("cantidad"), amount("punitario").alias("punitario"))
    (rows.groupBy("ledger", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("filas"), F.sum("cantidad").cast(TOTAL).alias("cantidad"),
        F.max("punitario").cast(TOTAL).alias("punitario_maximo"), F.max("id").alias("ultimo"))
     .write.mode("append").parquet(path))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Totals for every choice of code, store and month, from the summary alone.

    ``por_codigo``, ``por_ubicacion`` and ``por_mes`` tell which of them a row is for;
    the others are NULL there."""
    parts = _stored(spark, path, _PARTS)
    # Parts of several updates are merged before they are dealt to the choices.
    merged = parts.groupBy("ledger", *DIMENSIONS).agg(
        F.sum("filas").alias("filas"), F.sum("cantidad").alias("cantidad"),
        F.max("punitario_maximo").alias("punitario_maximo"))
    sets = [["ledger", *[d for d, used in zip(DIMENSIONS, choice, strict=True) if used]]
            for choice in product([True, False], repeat=len(DIMENSIONS))]
    flags = [(F.grouping(d) == 0).alias(f"por_{d}") for d in DIMENSIONS]
    totals = merged.groupingSets([[F.col(c) for c in x] for x in sets], "ledger", *DIMENSIONS).agg(
        *flags, F.sum("filas").alias("filas"), F.sum("cantidad").cast("double").alias("cantidad"),
        F.max("punitario_maximo").cast("double").alias("punitario_maximo"))
    return totals.select("ledger", *[f"por_{d}" for d in DIMENSIONS], *DIMENSIONS, "filas", "cantidad",
                         "punitario_maximo")


def update_item_sketches(issues: DataFrame, path: str) -> None:
    """Add the ledger's new rows to the monthly sketches of issued items at ``path``."""
    rows = _new_rows(issues, _stored(issues.sparkSession, path, _SKETCHES)).select(
        month_label(day_first_date("fecha_salida")).alias("mes"), "codigo", "id")
    (rows.groupBy("mes").agg(
        F.count(F.lit(1)).alias("filas"), F.hll_sketch_agg("codigo", SKETCH_BITS).alias("items"),
        F.max("id").alias("ultimo"))
     .write.mode("append").parquet(path))


def distinct_items_by_span(spark: SparkSession, path: str) -> DataFrame:
    """Rows and approximate number of distinct items of every span of months, from
    the sketches alone. Their number is bounded by the calendar."""
    months = (_stored(spark, path, _SKETCHES).where("mes is not null").groupBy("mes")
              .agg(F.sum("filas").alias("filas"), F.hll_union_agg("items").alias("items")))
    starts = months.select(F.col("mes").alias("desde"))
    within = Window.partitionBy("desde").orderBy("hasta")
    # Each start is its own task's work: a running union over the months after it.
    return (starts.join(months.withColumnRenamed("mes", "hasta"), F.col("desde") <= F.col("hasta"))
            .select("desde", "hasta", F.sum("filas").over(within).alias("filas"),
                    F.hll_sketch_estimate(F.hll_union_agg("items").over(within)).alias("items_aprox")))
