"""Ordered sources: the first one that can be read wins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_with_fallback(spark: SparkSession, readers: Sequence[Callable[[], DataFrame]],
                       empty_schema: str) -> DataFrame:
    """Try each reader in turn; return the first that reads.

    Reads are lazy, so each candidate is probed with ``take(1)``. A source
    that reads but holds no rows is accepted (it does not fall through).
    When every reader fails the result is an empty frame of ``empty_schema``.
    """
    for reader in readers:
        try:
            df = reader()
            df.take(1)
            return df
        except Exception:  # any failure means: try the next source
            continue
    return spark.createDataFrame([], empty_schema)
