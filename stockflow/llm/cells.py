"""Comparing the members of groups with each other, whatever a group's size.

A group that is too large for one task is cut into parts, and each pair of
parts becomes a cell of its own. Every pair of members meets in some cell, a
cell's memory is bounded, and cells spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["key", "low", "high"]
PART_BYTES = 4_000_000


def deal_cells(rows: DataFrame, size: Column, part_bytes: int = PART_BYTES) -> DataFrame:
    """Deal ``rows (key, id, ...)`` to cells ``(key, low, high)``; ``own`` is a
    row's part. ``size`` is the bytes that a row will need. Rows alone in
    their group are left out."""
    groups = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes"))
              .where("n > 1").select("key", F.ceil(F.col("bytes") / part_bytes).alias("parts")))
    return (rows.join(groups, "key")
            .withColumn("own", F.pmod(F.xxhash64("id"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("low", F.least("own", "other"))
            .withColumn("high", F.greatest("own", "other"))
            .drop("parts", "other"))


def gathered(dealt: DataFrame) -> DataFrame:
    """Bring the rows of each cell together."""
    return dealt.repartition(*CELL).sortWithinPartitions(*CELL)


def each_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after the other, from :func:`gathered` rows."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in CELL])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            now = tuple(keys[:, a])
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of ``n`` members the first member that links lead to.

    ``near(i)`` tells for all members whether they link with ``i``. A member
    already reached isn't compared again, so groups of close copies take
    little more than one comparison for each member.
    """
    root = np.arange(n)
    waiting = np.arange(n)
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        reached = [first]
        while reached and len(waiting):
            hit = near(reached.pop())[waiting]
            root[waiting[hit]] = first
            reached.extend(waiting[hit])
            waiting = waiting[~hit]
    return root


def link_batch(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    """One link ``(a, b)`` from each member that isn't a root to its root."""
    other = root != np.arange(len(root))
    return pa.RecordBatch.from_pydict({"a": ids[other], "b": ids[root[other]]})
