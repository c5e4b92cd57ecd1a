"""Ledgers kept in SQLite files, read through a database connection.

The files come as rows ``(path, content)``, so they are read wherever the
cluster keeps them. A file is read in ranges of its key, and those of a large
file are shared out among several tasks. Ranges are cut by rows, not by key
values, so a gap in the keys leaves no task without work.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.schemas import LedgerKind

ROWS_PER_RANGE = 500_000
BYTES_PER_TASK = 128 << 20
_BATCH_ROWS = 10_000
_EDGES = """
SELECT DISTINCT id FROM (SELECT id, ROW_NUMBER() OVER (ORDER BY id) - 1 AS place
                         FROM {table} WHERE id IS NOT NULL)
WHERE place > 0 AND place % ? = 0 ORDER BY id
"""
# The first range has no lower edge and takes rows without a key too.
_LINES = """
SELECT {columns} FROM {table}
WHERE (:low IS NULL OR id >= :low) AND (:high IS NULL OR id < :high OR (:low IS NULL AND id IS NULL))
"""


def _opened(content: bytes | None) -> sqlite3.Connection:
    if not content:
        raise sqlite3.DatabaseError("file is empty")
    database = sqlite3.connect(":memory:")
    database.text_factory = lambda raw: raw.decode("utf-8", "replace")
    database.deserialize(content)
    return database


def _ranges(database: sqlite3.Connection, kind: LedgerKind, rows: int) -> list[tuple[int | None, int | None]]:
    """The key ranges of a file. Fails if the ledger or a column is missing."""
    database.execute(f"SELECT {', '.join(kind.columns)} FROM {kind.name} LIMIT 1").fetchall()
    edges = database.execute(_EDGES.format(table=kind.name), (rows,))
    return list(pairwise([None, *(r[0] for r in edges), None]))


def _reader(kind: LedgerKind, rows_per_range: int) -> Callable:
    texts = [f"CAST({c} AS TEXT)" for c in kind.text_columns]
    query = _LINES.format(table=kind.name, columns=", ".join(["id", *texts]))
    types = [pa.int64()] + [pa.string()] * len(texts)

    def batch_of(path: str, error: str | None, lines: list[tuple]) -> pa.RecordBatch:
        values = [pa.array(c, t) for c, t in zip(zip(*lines, strict=True), types, strict=True)]
        same = [pa.array([x] * len(lines), pa.string()) for x in (path, error)]
        return pa.RecordBatch.from_arrays([*same, *values], ["path", "error", *kind.columns])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                path, content, part, parts = (x.as_py() for x in row)
                try:
                    database = _opened(content)
                    ranges = _ranges(database, kind, rows_per_range)
                except sqlite3.Error as problem:
                    # A file that can't be read gives one line without values.
                    if part == 0:
                        yield batch_of(path, str(problem), [(None,) * len(types)])
                    continue
                for low, high in ranges[part::parts]:
                    found = database.execute(query, {"low": low, "high": high})
                    while some := found.fetchmany(_BATCH_ROWS):
                        yield batch_of(path, None, some)
                database.close()
    return read


def scan_database_files(files: DataFrame, kind: LedgerKind, rows_per_range: int = ROWS_PER_RANGE,
                        bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
    """All lines of the ledger ``kind`` in SQLite ``files (path, content)``.

    Returns ``path``, ``error`` and the ledger's columns, values unchanged; the
    table in a file is named after the ledger. ``error`` is null but for files
    that can't be read or lack the table or a column: these give one row with
    the reason. An empty ledger gives no rows. Lines that repeat a key or have
    none are read once each.

    A file is read in ranges of ``rows_per_range`` lines. It goes to one task for
    each ``bytes_per_task`` of its size, which share its ranges, and only some
    lines at a time are in memory beside it.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.length("content") / bytes_per_task)).cast("int")
    shares = (files.select("path", "content", parts.alias("parts"))
              .select("path", "content", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "parts"))
    columns = ", ".join(f"{c} string" for c in kind.text_columns)
    return (shares.repartition("path", "part")
            .mapInArrow(_reader(kind, rows_per_range), f"path string, error string, id long, {columns}"))
