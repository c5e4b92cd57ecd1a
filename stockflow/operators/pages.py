"""Any page of a large ledger without reading the rows before it.

A stored index holds, for each range of keys, how many rows it has. The index of
a ledger to which rows are only added at the end grows with it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RANGE_ROWS = 100_000
INDEX = "primera long, ultima long, filas long"


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(INDEX).parquet(path)
    except AnalysisException:       # nothing is indexed yet
        return spark.createDataFrame([], INDEX)


def index_pages(ledger: DataFrame, path: str, key: str = "id", range_rows: int = RANGE_ROWS) -> None:
    """Add the rows above the last indexed key to the page index at ``path``.

    Keys are whole numbers, unique and never null. Only their column is read."""
    last = _stored(ledger.sparkSession, path).agg(F.max("ultima")).first()[0]
    keys = ledger.select(F.col(key).cast("long").alias("k"))
    keys = keys if last is None else keys.where(F.col("k") > last)
    ranges = math.ceil(keys.count() / range_rows)
    if ranges:
        (keys.repartitionByRange(ranges, "k").groupBy(F.spark_partition_id().alias("r"))
         .agg(F.min("k").alias("primera"), F.max("k").alias("ultima"), F.count(F.lit(1)).alias("filas"))
         .drop("r").coalesce(1).write.mode("append").parquet(path))


def indexed_rows(spark: SparkSession, path: str) -> int:
    """How many rows the page index covers."""
    return _stored(spark, path).agg(F.coalesce(F.sum("filas"), F.lit(0))).first()[0]


def indexed_page(ledger: DataFrame, path: str, page: int, size: int = 15, key: str = "id") -> DataFrame:
    """Page ``page`` (from 0) of ``size`` rows in key order, with ``posicion`` from 1.

    The keys that bound the page's ranges are pushed down into the scan, so files
    and row groups elsewhere are skipped, however deep the page is. Rows after
    the last indexed key appear once :func:`index_pages` has run again."""
    first = page * size
    earlier = Window.orderBy("primera").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so a small table.
    ranges = _stored(ledger.sparkSession, path).withColumn("antes", F.coalesce(
        F.sum("filas").over(earlier), F.lit(0)))
    met = ranges.where((F.col("antes") < first + size) & (F.col("antes") + F.col("filas") > first))
    bounds = met.agg(F.min("primera"), F.max("ultima"), F.min("antes")).first()
    if bounds[0] is None:
        return ledger.limit(0).withColumn("posicion", F.lit(0).cast("long"))
    rows = ledger.where(F.col(key).between(bounds[0], bounds[1])).orderBy(key)
    rows = rows.offset(first - bounds[2]).limit(size)
    place = F.row_number().over(Window.orderBy(key)) + F.lit(first)
    return rows.withColumn("posicion", place.cast("long"))
