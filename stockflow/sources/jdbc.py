"""Relational databases through JDBC, read in parallel key ranges.

A partitioned read issues one query per range of a numeric column. Spark
adds ``col < b1`` (plus ``col IS NULL``) to the first range and
``col >= bn`` to the last, so no row at a range edge is lost or read twice.
Bounds default to the column's own minimum and maximum, fetched with one
small aggregate query that runs in the database.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _bounds(spark: SparkSession, url: str, table_or_query: str, column: str,
            properties: dict[str, str]):
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table_or_query}) b"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    return (row["LO"] if "LO" in row else row["lo"]), (row["HI"] if "HI" in row else row["hi"])


def as_subquery(sql: str, alias: str = "q") -> str:
    """Caller SQL in the form a partitioned read accepts: ``(sql) alias``."""
    return f"({sql}) {alias}"


def scan_jdbc(spark: SparkSession, url: str, table_or_query: str,
              partition_column: str | None = None, num_partitions: int = 8,
              lower_bound: int | None = None, upper_bound: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Load a table (or ``(SELECT ...) alias``) through JDBC.

    With ``partition_column`` the read is split into ``num_partitions``
    ranges of that column, each fetched by its own task."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    if lower_bound is None or upper_bound is None:
        lo, hi = _bounds(spark, url, table_or_query, partition_column, props)
        if lo is None:
            return spark.read.jdbc(url, table_or_query, properties=props)
        lower_bound = int(lo) if lower_bound is None else lower_bound
        upper_bound = int(hi) + 1 if upper_bound is None else upper_bound
    return spark.read.jdbc(url, table_or_query, column=partition_column,
                           lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Append (or write) rows to a database table, one connection per task."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def jdbc_reader_from_conf(spark: SparkSession, prefix: str) -> Callable[[], DataFrame] | None:
    """A reader for ``<prefix>.jdbc.url`` / ``.table`` (and optional
    ``.user``, ``.password``, ``.driver``) session settings, if configured."""
    url = spark.conf.get(f"{prefix}.jdbc.url", None)
    table = spark.conf.get(f"{prefix}.jdbc.table", None)
    if not url or not table:
        return None
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"{prefix}.jdbc.{key}", None)
        if value:
            props[key] = value
    return lambda: scan_jdbc(spark, url, table, properties=props)
