"""Excel exports imported into both ledgers as they land.

The stream's log remembers which files were read. Each batch of files replaces
only its own folders, ``lote=<batch id>``, so a batch repeated after a crash writes
nothing twice. A path that came with an earlier batch is not imported again.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.imports import assign_row_ids, movement_year
from stockflow.schemas import LEDGERS
from stockflow.sources import sheets
from stockflow.sources.ledger_store import PARTITION_COLUMN
from stockflow.sources.xlsx import parse_workbooks
from stockflow.streaming.imports import BATCH_COLUMN, _earlier

UPLOADS = "uploads/"
STATUS = "path string, ledger string, estado string, filas long, mensaje string"
# Columns that both ledgers have, in the order of the imported lines.
SHARED_COLUMNS = ["sistema", "tipo", "partida", "proveedor", "gerencia", "departamento", "ubicacion",
                  "codigo", "codigo_anterior", "item", "unidad", "grupo", "subgrupo", "cantidad",
                  "punitario", "total"]


def _origin_schema(name: str) -> str:
    columns = ", ".join(f"{c} string" for c in LEDGERS[name].text_columns)
    return f"path string, row_no int, id long, {columns}"


def import_files(spark: SparkSession, files: DataFrame, batch_id: int, target: str,
                 last_ids: dict[str, int], prefix: str = UPLOADS) -> None:
    """Import one batch of ``files (path, arrived, content)``.

    The second part of a path, such as ``uploads/salidas/x.xlsx``, names its
    ledger; files elsewhere are ignored. Rows get keys above ``last_ids`` and
    above those of earlier batches. Every file gets a status."""
    def own(name: str) -> str:
        return f"{target}/{name}/{BATCH_COLUMN}={batch_id}"

    known = reduce(lambda a, b: a | b, [F.col("path").startswith(f"{prefix}{k}/") for k in LEDGERS])
    done = _earlier(spark, f"{target}/status", STATUS, batch_id).select("path")
    new = (files.where(known).dropDuplicates(["path"]).join(done, "path", "left_anti")
           .persist(StorageLevel.MEMORY_AND_DISK))
    rows = parse_workbooks(new).persist(StorageLevel.MEMORY_AND_DISK)
    reports = []
    for kind in LEDGERS.values():
        folder = f"{prefix}{kind.name}/"
        staged = sheets.stage_exports(rows, kind, folder).persist(StorageLevel.MEMORY_AND_DISK)
        before = _earlier(spark, f"{target}/{kind.name}", _origin_schema(kind.name), batch_id)
        start = max(last_ids.get(kind.name, 0), before.agg(F.max("id")).first()[0] or 0)
        (assign_row_ids(staged, start).select("path", "row_no", *kind.columns)
         .withColumn(PARTITION_COLUMN, movement_year(kind)).hint("rebalance", PARTITION_COLUMN)
         .write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(own(kind.name)))
        reports.append((sheets.file_status(rows.where(F.col("path").startswith(folder)), staged, folder),
                        staged))
    status = reports[0][0].union(reports[1][0]).drop("ledger")
    # A workbook without a single cell gives no rows, so it's missing so far.
    whole = new.select("path", F.split("path", "/")[1].alias("ledger")).join(status, "path", "left")
    (whole.select("path", "ledger", F.coalesce("estado", F.lit("error")).alias("estado"),
                  F.coalesce("filas", F.lit(0)).cast("long").alias("filas"),
                  F.when(F.col("estado").isNull(), "the first sheet is empty")
                  .otherwise(F.col("mensaje")).alias("mensaje"))
     # Written last: it marks the files as imported.
     .write.mode("overwrite").parquet(own("status")))
    for x in (new, rows, *[staged for _, staged in reports]):
        x.unpersist()


def import_as_they_land(files: DataFrame, target: str, checkpoint: str,
                        last_ids: dict[str, int] | None = None, prefix: str = UPLOADS) -> None:
    """Import all files of the stream ``files`` that are not imported yet, then stop.

    Call it again, by a scheduler or after a crash, and it goes on from
    ``checkpoint``. ``target`` gets a folder per ledger and one for the status."""
    (files.writeStream.foreachBatch(lambda batch, number: import_files(
        files.sparkSession, batch, number, target, last_ids or {}, prefix))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def imported_lines(spark: SparkSession, target: str) -> DataFrame:
    """Every imported row with the file and sheet row that it comes from. Both
    ledgers' rows have ``documento``, ``fecha`` and the columns they share."""
    def lines(name: str) -> DataFrame:
        kind = LEDGERS[name]
        return (spark.read.schema(_origin_schema(name)).parquet(f"{target}/{name}")
                .select("path", "row_no", F.lit(name).alias("ledger"),
                        F.col(kind.document_column).alias("documento"),
                        F.col(kind.date_column).alias("fecha"), *SHARED_COLUMNS))

    return lines("salidas").union(lines("ingresos"))


def import_status(spark: SparkSession, target: str) -> DataFrame:
    """One row per file: its ledger, whether it was imported, its rows, and why not."""
    return spark.read.schema(STATUS).parquet(f"{target}/status")
