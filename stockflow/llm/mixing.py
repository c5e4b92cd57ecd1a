"""Mixing sources to target weights in blocks of a fixed number of words."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.storage import small_table, stored

BLOCK_WORDS = 64
MOST_REPEATS = 3
_ROUNDS = 20
_BUCKET_ROWS = 2_000
_RUN = 5_000
# White space, words and white space at the end: their pieces make up the text.
_PIECE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+$)?"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: Mapping, weights: Mapping, most: int = MOST_REPEATS) -> dict:
    """Words to take from each source: shares by weight of all words, but at
    most ``most`` times what the source has; the rest is shared again."""
    left, total = dict(weights), float(sum(sizes.values()))
    targets: dict = {}
    while left:
        weight = sum(left.values())
        full = [s for s in left if total * left[s] > most * sizes[s] * weight]
        if not full:
            return targets | {s: total * w / weight for s, w in left.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            del left[s]
        total -= sum(targets[s] for s in full)
    return targets


class Draw(NamedTuple):
    """``n`` blocks of a source for one output shard, after ``before`` others."""

    shard: int
    source: str | None
    first_slot: int
    before: int
    n: int


def draw_counts(wanted: Mapping, shards: int, rng: random.Random) -> list[Draw]:
    """Blocks of each source for each output shard.

    A shard's counts are a multinomial draw, weighted by what each source still
    has to give and held within it. So every source comes to exactly its wanted
    blocks in the end.
    """
    taken = dict.fromkeys(wanted, 0)
    draws = []
    for shard in range(shards):
        others = sum(wanted.values()) - sum(taken.values())
        rest = others // (shards - shard)
        slot = 0
        for source, want in wanted.items():
            have = want - taken[source]
            if not have:
                continue
            n = rng.binomialvariate(rest, have / others)
            others -= have
            n = max(rest - others, min(n, have))
            if n:
                draws.append(Draw(shard, source, slot, taken[source], n))
            taken[source] += n
            slot += n
            rest -= n
    return draws


def permuted(index: Column, size: Column, salt: Column) -> Column:
    """Where a pseudorandom permutation of ``0 .. size - 1`` takes ``index``.

    Each round pairs the indexes around a secret centre and swaps a pair or
    leaves it, as a hash of the pair says (the swap-or-not shuffle), so no
    table of the permutation is needed.
    """
    def swap(x: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(salt, step), size) - x, size)
        return F.when(F.pmod(F.xxhash64(salt, step, F.greatest(x, other)), F.lit(2)) == 0,
                      other).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index, swap)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", shards: int = 8,
                seed: int = 0, texts: bool = True,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Draw a mixture as large as the input in which sources have set shares.

    ``weights`` go to the sources by code point order, null last, and repeat.
    No source is taken more than three times over. Returns two tables:

    * the mixture, a row per piece of a document: all columns of ``docs``,
      ``shard``, ``slot`` (the block's place there), ``place`` (words of the
      block before the piece), ``first_word`` (words of the document before it),
      ``n_words``, ``ends`` (no word of the document follows), and the piece's
      own text if ``texts`` is set (else the text column is left out);
    * the sources: ``source``, ``source_size`` and ``target`` in words.

    The words of a source lie end to end and are cut into blocks of
    ``block_words``, so no piece is longer than that. Each output
    shard draws how many blocks it takes of each source. The n-th block taken
    is found by a permutation of the source's blocks, a new one every time
    the source is used up, and a join on the index brings in its pieces.

    One row per source and shard goes through the driver, as weights are set
    by source. Sums run in hashed buckets, so a source may hold most rows.
    Texts that are null or have no words never enter the mixture. Repeated
    rows and ids are drawn like others. Input columns named as an added one
    are replaced. An empty table gives no rows. Equal seeds and rows give
    equal mixtures.
    """
    spark = docs.sparkSession
    added = ["shard", "slot", "place", "first_word", "n_words", "ends"]
    whole = (docs.drop(*[c for c in added if c not in (id_col, text_col, source_col)])
             .withColumns({"_size": word_count(F.col(text_col)),
                           "_row": F.monotonically_increasing_id()}))
    whole = stored(whole if texts else whole.select(id_col, source_col, "_size", "_row"), "mixing")
    rows = whole.select("_row", "_size", F.col(id_col).alias("_id"), F.col(source_col).alias("_from"))
    totals = (rows.groupBy(F.col("_from").alias("source"))
              .agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n"))).collect()
    # Strings of Python compare by code point.
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = {r.source: r.size for r in totals}
    targets = target_sizes(sizes, {r.source: weights[i % len(weights)]
                                   for i, r in enumerate(totals)})
    report = small_table(spark, [(s, sizes[s], targets[s]) for s in sizes],
                         "source string, source_size long, target double")
    blocks = {s: -(-n // block_words) for s, n in sizes.items()}
    wanted = {s: min(MOST_REPEATS * blocks[s], round(targets[s] * blocks[s] / sizes[s]))
              if sizes[s] else 0 for s in sizes}
    draws = draw_counts(wanted, shards, random.Random(seed))
    drawn = small_table(spark, [(*draw, blocks[draw.source]) for draw in draws],
                        "shard int, source string, first long, before long, n long, blocks long")
    # Long runs of slots are cut, so that all tasks work out their share.
    at = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(_RUN).cast("long")))
    drawn = drawn.withColumn("at", at).select(
        "shard", "source", "blocks", *[(F.col(c) + F.col("at")).alias(c) for c in ("first", "before")],
        F.least(F.lit(_RUN), F.col("n") - F.col("at")).alias("n")
    ).repartition(sum(draw.n for draw in draws) // (4 * _RUN) + 1, "shard", "before")

    def slot(i: Column) -> Column:
        nth = F.col("before") + i
        salt = F.xxhash64(F.lit(seed), "source", F.floor(nth / F.col("blocks")))
        return F.struct((F.col("first") + i).alias("slot"), permuted(
            F.pmod(nth, F.col("blocks")), F.col("blocks"), salt).alias("block"))

    drawn = drawn.select("shard", F.col("source").alias("_source"), F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("n") - 1), slot)).alias("_slot"))

    buckets = 1 + max((r.n for r in totals), default=0) // _BUCKET_ROWS
    bucket = F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(buckets))
    rows = rows.withColumn("_bucket", bucket)
    sums = rows.groupBy(F.col("_from").alias("_source"), F.col("_bucket").alias("_of")).agg(
        F.sum("_size").alias("_sum"))
    # One row for each bucket of a source.
    earlier = Window.partitionBy("_source").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_source", "_of", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))
                       .alias("_before"))
    within = Window.partitionBy("_from", "_bucket").orderBy("_id", "_size", "_row").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (rows.withColumn("_start", F.coalesce(F.sum("_size").over(within), F.lit(0)))
              .join(sums,
                    F.col("_from").eqNullSafe(F.col("_source"))
                    & (F.col("_bucket") == F.col("_of")))
              .withColumn("_start", F.col("_start") + F.col("_before"))
              .where("_size > 0").drop("_source", "_of", "_before", "_bucket"))

    def piece(block: Column) -> Column:
        start = F.greatest(block * block_words, F.col("_start")) - F.col("_start")
        end = F.least((block + 1) * block_words - F.col("_start"), F.col("_size"))
        place = F.greatest(F.col("_start") - block * block_words, F.lit(0))
        return F.struct(block.alias("block"), place.alias("place"), start.alias("first_word"),
                        (end - start).alias("n_words"), (end == F.col("_size")).alias("ends"))

    covers = F.sequence(F.floor(F.col("_start") / block_words),
                        F.floor((F.col("_start") + F.col("_size") - 1) / block_words))
    pieces = placed.select("_row", "_from", F.explode(F.transform(covers, piece)).alias("_piece"))
    # Both sides grow with the corpus, which Spark can't tell of the slots.
    taken = pieces.join(drawn.hint("merge"), F.col("_from").eqNullSafe(F.col("_source"))
                        & (F.col("_piece.block") == F.col("_slot.block")))
    uses = F.struct("shard", "_slot.slot", "_piece.place", "_piece.first_word", "_piece.n_words", "_piece.ends")
    # A document has at most three uses of each of its blocks, so its text moves
    # once and is cut where it arrives.
    taken = taken.groupBy("_row").agg(F.collect_list(uses).alias("_uses"))
    mixed = whole.join(taken, "_row")
    if texts:
        def cut(use: Column, words: Column) -> Column:
            own = F.slice(words, (use["first_word"] + 1).cast("int"), use["n_words"].cast("int"))
            return use.withField("text", F.array_join(own, ""))

        # The outer transform has one element: it splits a text once for all uses.
        split = F.array(F.regexp_extract_all(text_col, F.lit(_PIECE), F.lit(0)))
        mixed = mixed.withColumn("_uses", F.transform(
            split, lambda words: F.transform("_uses", lambda use: cut(use, words)))[0]).drop(text_col)
    mixed = mixed.withColumn("_use", F.explode("_uses"))
    kept = [F.col("_use.text").alias(c) if c == text_col else F.col(c)
            for c in docs.columns if c not in added and (texts or c in (id_col, source_col))]
    return mixed.select(*kept, *[f"_use.{c}" for c in added]), report
