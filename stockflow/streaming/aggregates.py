"""Aggregates kept current while issue lines stream into the ledger.

Issue lines may carry dates years before lines already seen; no watermark
is set, so late rows always update their month. The state holds one row
per group - months x store locations, or lines x items - which is bounded
by the calendar and the catalogue, not by the number of issue lines.
Each micro-batch publishes the complete result in a folder of its own, so a
replayed batch never double counts, and readers always find a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.parsing import day_first_date, month_label, quantity
from stockflow.operators.consumption import issue_movements
from stockflow.operators.planning import monthly_line_consumption, reorder_history
from stockflow.schemas import ISSUES
from stockflow.session import ensure_checkpoint_dir

BATCH_COLUMN = "lote"


def _issue_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(ISSUES.text_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(aggregated: DataFrame, publish, checkpoint: str) -> None:
    query = (aggregated.writeStream.outputMode("complete")
             .foreachBatch(lambda df, batch_id: publish(df, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _publish(df: DataFrame, output: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")


def published(spark: SparkSession, output: str) -> DataFrame:
    """The result that the last batch published at ``output``."""
    every = spark.read.parquet(output)
    last = every.agg(F.max(BATCH_COLUMN)).first()[0]
    return every.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)


def monthly_issues_by_location_stream(spark: SparkSession, source: str, output: str,
                                      checkpoint: str,
                                      max_files_per_trigger: int | None = None) -> None:
    """Issued quantity and rows per (month, store) over every dated issue
    line streamed so far; published to ``output``."""
    lines = _issue_stream(spark, source, max_files_per_trigger).select(
        month_label(day_first_date("fecha_salida")).alias("mes"),
        F.coalesce(F.col("ubicacion"), F.lit("")).alias("ubicacion"),
        quantity("cantidad").alias("qty"))
    aggregated = (lines.where(F.col("mes").isNotNull()).groupBy("mes", "ubicacion")
                  .agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("filas")))

    def publish(df: DataFrame, batch_id: int) -> None:
        _publish(df.select("mes", "ubicacion", F.col("qty").cast("double").alias("cantidad"),
                           "filas"), output, batch_id)

    _run(aggregated, publish, checkpoint)


def reorder_refresh_stream(spark: SparkSession, source: str, params: DataFrame,
                           output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Per-line daily rate and reorder point of maintenance chemicals as of
    every month end, refreshed from the issue stream.

    The state keeps, per month, line, code and item, the consumption and the
    first and last date. A late row so updates its own month and all later
    ones."""
    # The parameters are read once per run, not once per micro-batch.
    ensure_checkpoint_dir(spark)
    params = params.select("codigo", "lead_time_dias", "factor_riesgo").checkpoint(eager=True)
    lines = issue_movements(_issue_stream(spark, source, max_files_per_trigger))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.persist()
        _publish(reorder_history(df, params), output, batch_id)
        df.unpersist()

    _run(monthly_line_consumption(lines), publish, checkpoint)
