"""Uniform shuffling of rows into shards of exactly equal size."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.storage import small_table, stored

_BUCKET_ROWS = 5_000


def hypergeometric(drawn: int, marked: int, others: int, rng: random.Random) -> int:
    """How many of ``drawn`` rows are marked, out of ``marked + others`` rows.

    Inversion that starts at the most likely count and goes outwards, so the
    steps grow with the spread, not with the counts.
    """
    low, high = max(0, drawn - others), min(drawn, marked)
    k = min(high, max(low, (drawn + 1) * (marked + 1) // (marked + others + 2)))

    def choices(n: int, r: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(r + 1) - math.lgamma(n - r + 1)

    p = up = down = math.exp(choices(marked, k) + choices(others, drawn - k)
                             - choices(marked + others, drawn))
    left = rng.random() - p
    above = below = k
    while left > 0 and (above < high or below > low):
        if above < high:
            up *= (marked - above) * (drawn - above) / ((above + 1) * (others - drawn + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (others - drawn + below) / ((marked - below + 1) * (drawn - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
    return k


def communication_matrix(parts: Sequence[int], shards: int, rng: random.Random) -> list[list[int]]:
    """Rows that each part sends to each shard in a uniform shuffle of all
    rows, with shard sizes at most one apart."""
    total = sum(parts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in parts:
        others, row = sum(room), []
        for space in room:
            others -= space
            n = hypergeometric(size, space, others, rng)
            row.append(n)
            size -= n
        room = [space - n for space, n in zip(room, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0, without gaps): a uniform shuffle in
    which shard sizes are at most one apart.

    Each task first permutes its own rows and stores them. From the number of
    rows of each task, a matrix of exact counts says how many go to which
    shard. After that exchange, rows are permuted again within their shard, in
    buckets of a random number so that no shard is the work of one task.

    Rows are dealt whatever they hold, so nulls, repeated rows and ids, empty
    and long texts need no care, and equal texts may part. Input columns named
    ``shard`` or ``slot`` are replaced. An empty table gives no rows.
    """
    row = F.monotonically_increasing_id()
    dealt = docs.drop("shard", "slot").withColumn("_draw", F.xxhash64(F.lit(seed), row))
    # Sorting by random numbers permutes a task's rows; then they are numbered.
    local = stored(dealt.sortWithinPartitions("_draw").withColumn("_row", row), "shards")
    part, rank = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    # One row for each task of the first pass.
    parts = local.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part")
    sizes = [(r.part, r.n) for r in parts.collect()]
    matrix = communication_matrix([n for _, n in sizes], shards, random.Random(seed))
    ends = []
    for (number, _), counts in zip(sizes, matrix, strict=True):
        first = 0
        for shard, n in enumerate(counts):
            if n:
                ends.append((number, shard, first, first + n))
            first += n
    cuts = (small_table(docs.sparkSession, ends, "part long, shard int, first long, last long")
            .groupBy("part").agg(F.array_sort(F.collect_list(F.struct("last", "shard")))
                                 .alias("_ends")))

    buckets = 1 + sum(n for _, n in sizes) // shards // _BUCKET_ROWS
    target = F.filter("_ends", lambda x: rank < x["last"])[0]["shard"]
    sent = (local.join(F.broadcast(cuts), part == F.col("part")).withColumn("shard", target)
            .withColumn("_draw", F.xxhash64(F.lit(seed + 1), "_row"))
            .withColumn("_bucket", F.pmod("_draw", F.lit(buckets))).drop("part", "_ends"))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = sent.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = sent.withColumn("_place", F.row_number().over(
        Window.partitionBy("shard", "_bucket").orderBy("_draw", "_row")))
    return (ranked.join(before, ["shard", "_bucket"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1)
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))
