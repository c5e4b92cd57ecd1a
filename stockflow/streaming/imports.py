"""Incremental import: workbooks are imported as their rows land, each file
exactly once, across stops and restarts.

The landing folder holds raw sheet rows (``path, row_no, arrived, cells``) as
Parquet files; a workbook's rows may be spread over several of them. The
stream's file log (in the checkpoint) remembers which landing files were
consumed. Each micro-batch then

1. stores its raw rows, and takes those of its workbooks that came earlier,
   so that a workbook's header is known whichever part brought it,
2. stages them and leaves out the rows ``(path, row_no)`` already imported,
3. keys the rest above the largest key written by earlier batches (or the base
   ledger's) and overwrites its own ``lote=<batch id>`` folders.

Because a batch only ever replaces its own folders, a batch replayed after
a crash writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stockflow.operators.imports import assign_row_ids, movement_year
from stockflow.schemas import SHEET_ROWS_SCHEMA, LedgerKind
from stockflow.sources import sheets

BATCH_COLUMN = "lote"


_ROW_KEYS = "path string, row_no int, id long"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What earlier batches wrote below ``path``; no rows before the first."""
    schema = f"{schema}, {BATCH_COLUMN} long"
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(BATCH_COLUMN) < batch_id)


def import_batch(spark: SparkSession, rows: DataFrame, batch_id: int, kind: LedgerKind,
                 ledger_path: str, base_max_id: int) -> None:
    """Import one micro-batch of landed sheet rows into ``ledger_path``."""
    def own(name: str) -> str:
        return f"{ledger_path}/{name}/{BATCH_COLUMN}={batch_id}"

    rows = rows.where(F.col("path").startswith(kind.landing_prefix))
    rows.write.mode("overwrite").parquet(own("_raw"))
    rows = spark.read.schema(rows.schema).parquet(own("_raw"))
    raw = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    before = _earlier(spark, f"{ledger_path}/_raw", raw, batch_id).drop(BATCH_COLUMN)
    done = _earlier(spark, f"{ledger_path}/_rows", _ROW_KEYS, batch_id)
    whole = rows.unionByName(before.join(rows.select("path").distinct(), "path", "left_semi"))

    staged = sheets.stage_exports(whole, kind).persist()
    new = staged.join(done.select("path", "row_no"), ["path", "row_no"], "left_anti")
    start = max(base_max_id, done.agg(F.max("id")).first()[0] or 0)
    keyed = assign_row_ids(new, start).persist()
    (keyed.select(*kind.columns).withColumn("anio", movement_year(kind))
     .write.mode("overwrite").partitionBy("anio")
     .parquet(f"{ledger_path}/{BATCH_COLUMN}={batch_id}"))
    sheets.file_status(whole, staged).write.mode("overwrite").parquet(own("_status"))
    keyed.select("path", "row_no", "id").write.mode("overwrite").parquet(own("_rows"))
    keyed.unpersist()
    staged.unpersist()


def incremental_import(spark: SparkSession, landing: str, ledger_path: str,
                       checkpoint: str, kind: LedgerKind, base_max_id: int = 0,
                       max_files_per_trigger: int | None = None) -> None:
    """Import every landing file not yet consumed, then stop.

    Runs with ``availableNow``: a scheduler (or a restart) simply calls it
    again and it resumes from ``checkpoint``."""
    reader = spark.readStream.schema(SHEET_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: import_batch(
                 spark, df, batch_id, kind, ledger_path, base_max_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def imported_rows(spark: SparkSession, ledger_path: str, kind: LedgerKind) -> DataFrame:
    """All rows the incremental import has written so far."""
    return spark.read.schema(kind.text_schema()).parquet(
        ledger_path).select(*kind.columns)


def imported_status(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The latest status of each workbook, imported or failed."""
    status = spark.read.parquet(f"{ledger_path}/_status")
    columns = [c for c in status.columns if c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*columns), BATCH_COLUMN).alias("s")
    return status.groupBy("path").agg(latest).select("s.*")
