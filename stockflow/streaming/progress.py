"""Progress of work orders whose jobs arrive separately.

Orders and jobs come in two streams, in any order and with any delay. Each batch
of jobs is stored as totals per order, each batch of orders as it is. Reading
merges both, so jobs wait in the store until their order arrives. A batch
repeated after a crash replaces its own folder and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.streaming.imports import BATCH_COLUMN

ORDERS = "id long, code string, title string"
JOBS = ("id long, trabajos long, abiertos long, minutos_parada long, primer_reporte timestamp_ntz, "
        "ultimo_cierre timestamp_ntz")


def job_totals(jobs: DataFrame) -> DataFrame:
    """Totals of unplanned jobs per work order."""
    return jobs.where("fk_work_order is not null").groupBy(F.col("fk_work_order").alias("id")).agg(
        F.count(F.lit(1)).alias("trabajos"), F.count_if(F.col("closed_at").isNull()).alias("abiertos"),
        F.coalesce(F.sum("downtime_minutes"), F.lit(0)).cast("long").alias("minutos_parada"),
        F.min("reported_at").cast("timestamp_ntz").alias("primer_reporte"),
        F.max("closed_at").cast("timestamp_ntz").alias("ultimo_cierre"))


def _keep(stream: DataFrame, summarise, folder: str, checkpoint: str) -> None:
    def write(batch: DataFrame, number: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={number}")

    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def follow_work_orders(orders: DataFrame, jobs: DataFrame, store: str, checkpoint: str) -> None:
    """Take in what both streams have brought since the last call, then stop."""
    _keep(orders, lambda x: x.select("id", "code", "title"), f"{store}/orders", f"{checkpoint}/orders")
    _keep(jobs, job_totals, f"{store}/jobs", f"{checkpoint}/jobs")


def work_order_progress(spark: SparkSession, store: str) -> DataFrame:
    """Every order that has arrived, with the totals of its jobs so far."""
    orders = spark.read.schema(ORDERS).parquet(f"{store}/orders")
    jobs = spark.read.schema(JOBS).parquet(f"{store}/jobs").groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("trabajos", "abiertos", "minutos_parada")],
        F.min("primer_reporte").alias("primer_reporte"), F.max("ultimo_cierre").alias("ultimo_cierre"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("trabajos", "abiertos", "minutos_parada")]
    return orders.join(jobs, "id", "left").select(
        "id", "code", "title", *counts, "primer_reporte", "ultimo_cierre")
