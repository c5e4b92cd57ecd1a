"""Reading the warehouse tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a
folder of part files). Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.schemas import LEDGERS

# Partition column of stored ledgers: year of the movement date.
YEAR_PARTITION = "anio"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One warehouse table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_ledger(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """The whole receipts (``ingresos``) or issues (``salidas``) ledger at
    ``location`` (a Parquet file or folder), as its stored text columns."""
    ledger = LEDGERS[kind]
    df = spark.read.parquet(location)
    present = [c for c in ledger.columns if c in df.columns]
    # A stored ledger's year partition is kept so date filters can prune it.
    if YEAR_PARTITION in df.columns:
        present.append(YEAR_PARTITION)
    return df.select(*present)


def ledger(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The ledger ``kind`` of the warehouse folder ``data_dir``."""
    return scan_ledger(spark, table_path(data_dir, kind), kind)
