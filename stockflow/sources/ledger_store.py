"""Ledger tables on storage: Parquet datasets partitioned by movement year.

A partition column ``anio`` (year of the movement date, NULL when the date
cannot be read) lets date filters prune whole years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from stockflow.operators.imports import movement_year
from stockflow.operators.ordering import scalar
from stockflow.schemas import LedgerKind

PARTITION_COLUMN = "anio"


def stored_schema(kind: LedgerKind) -> StructType:
    """A stored ledger's schema: key, text columns and the year partition."""
    return StructType(kind.text_schema().fields + [StructField(PARTITION_COLUMN, IntegerType())])


def ensure_ledger(spark: SparkSession, path: str, kind: LedgerKind) -> None:
    """Create an empty ledger at ``path`` when none exists."""
    try:
        spark.read.schema(stored_schema(kind)).parquet(path).limit(0).collect()
    except AnalysisException:
        empty = spark.createDataFrame([], kind.text_schema())
        (empty.withColumn(PARTITION_COLUMN, F.lit(None).cast("int"))
         .write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path))


def max_id(ledger: DataFrame) -> int:
    """The largest key of a ledger (0 for an empty one)."""
    return int(scalar(ledger.agg(F.max("id").alias("m")), "m") or 0)


def append_ledger(rows: DataFrame, path: str, kind: LedgerKind) -> None:
    """Append ledger rows (key plus text columns) to the ledger at ``path``.

    Rows are appended as given: importing a file twice adds its rows twice.
    """
    out = rows.select(*kind.columns).withColumn(PARTITION_COLUMN, movement_year(kind))
    # Rows of a year come together, so that a year gets few large files.
    out.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def read_ledger(spark: SparkSession, path: str, kind: LedgerKind) -> DataFrame:
    """A stored ledger's rows, without the partition column (an empty
    ledger reads as no rows)."""
    return spark.read.schema(stored_schema(kind)).parquet(path).select(*kind.columns)


def write_partitioned(df: DataFrame, path: str, year_col: str) -> DataFrame:
    """Write ``df`` partitioned by the year of ``year_col`` and read it back."""
    out = df.withColumn(PARTITION_COLUMN, F.year(year_col).cast("int"))
    out.hint("rebalance", PARTITION_COLUMN).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
