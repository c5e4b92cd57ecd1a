"""Language-model scoring with a probabilistic suffix tree over bytes.

A text is read as its words in lower case, a space after each, then an end
mark. The tree holds contexts of up to :data:`DEPTH` symbols. A context is a
state of its own only if what follows it differs enough from what follows the
same context without its oldest symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.minhash import text_blocks
from stockflow.llm.storage import stored
from stockflow.llm.wordcodes import IS_SPACE, mix, text_bytes, word_codes

DEPTH = 5
# A word that is looked up in memory makes up at least this share of all tokens, so
# there are at most five million. All others meet their counts in a join.
LEAST_SHARE = 2e-7
#: About as many edges of the tree are in memory at a time.
MOST_EDGES = 4_000_000
GAIN = 4.0        # least log-likelihood gain (nats) of a state over its parent
KINDS_BITS = 9     # up to 256 symbols follow a context
_END, _SPACE = 10, 32
_CACHE = 4_000_000
END_TOKEN = int(mix(np.array([_END], np.uint64)).view(np.int64)[0])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def symbol_keys(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each symbol of the texts: the symbol in the highest byte, then
    the symbols before it, nearest first. Also where each text's keys start.
    Before a text's first symbol there are end marks only."""
    letters = np.flatnonzero(~IS_SPACE[data])
    per_text = np.searchsorted(letters, starts)
    new = np.ones(len(letters), bool)
    new[1:] = np.diff(letters) > 1
    firsts = per_text[:-1][np.diff(per_text) > 0]
    new[firsts] = True
    word = np.cumsum(new)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(per_text))
    begins = per_text + np.append(0, word)[per_text] + np.arange(len(starts))
    symbols = np.full(begins[-1], _SPACE, np.uint8)
    symbols[np.arange(len(letters)) + word - 1 + text] = _LOWER[data[letters]]
    symbols[begins[1:] - 1] = _END
    keys = symbols.astype(np.int64) << (8 * DEPTH)
    for back in range(1, DEPTH + 1):
        before = np.full(len(symbols), _END, np.uint8)
        before[back:] = symbols[:-back]
        for place in range(back):
            at = begins[:-1] + place
            before[at[at < len(symbols)]] = _END
        keys |= before.astype(np.int64) << (8 * (DEPTH - back))
    return keys, begins


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))


class _Counter:
    """Counts of keys, gathered block by block."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, values: np.ndarray) -> None:
        self.parts.append(_counted(values))
        if len(self.parts) == 8:
            self.parts = [self.total()]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in self.parts])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        counts = np.concatenate([n for _, n in self.parts])[order]
        return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of symbols in their contexts in one task's texts."""
    words, symbols, texts = _Counter(), _Counter(), 0
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            data, starts = text_bytes(block)
            words.add(word_codes(data, starts, lower=True).codes.view(np.int64))
            symbols.add(symbol_keys(data, starts)[0])
            texts += len(block)
    if texts:
        words.add(np.full(texts, END_TOKEN))
        for is_word, counter in ((True, words), (False, symbols)):
            keys, counts = counter.total()
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_pydict(
                    {"is_word": np.full(len(keys[part]), is_word), "key": keys[part],
                     "n": counts[part]})


@dataclass
class Model:
    """What scoring needs: states by depth, and the frequent words."""

    tokens: int
    distinct: int
    words: tuple[np.ndarray, np.ndarray]
    edges: list[tuple[np.ndarray, np.ndarray]]
    states: list[tuple[np.ndarray, np.ndarray]]
    part: int = 0
    parts: int = 1

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the chance of each key's symbol after its context: from the
        root to the longest state. Each state's counts are smoothed by the last
        one's chances, which weigh as much as different symbols follow it."""
        p = np.full(len(keys), 1 / 256)
        own = _nearest(keys) % self.parts == self.part
        for depth, (edges, states) in enumerate(zip(self.edges, self.states, strict=True)):
            known = keys & _mask(depth)
            state = _looked_up(states, known & ((1 << 8 * DEPTH) - 1))
            total, kinds = state >> KINDS_BITS, state & ((1 << KINDS_BITS) - 1)
            p = np.where(total > 0, (_looked_up(edges, known) + kinds * p) / (total + kinds).clip(1), p)
        return np.where(own, np.log10(p), 0)


def _mask(depth: int) -> int:
    """Keeps a key's symbol and the nearest ``depth`` symbols before it."""
    return ((1 << 8 * (depth + 1)) - 1) << 8 * (DEPTH - depth)


def _nearest(keys):
    """The two symbols before a key's own, by which large trees are split."""
    return (keys >> 8 * (DEPTH - 2)) & 0xFFFF


def _looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    known, values = table
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.searchsorted(known, keys).clip(0, len(known) - 1)
    return np.where(known[at] == keys, values[at], 0)


def _sorted(rows: pa.Table, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    keys, first = np.unique(rows[key].to_numpy(), return_index=True)
    return keys, rows[value].to_numpy()[first]


def grown_tree(symbols: DataFrame) -> DataFrame:
    """The tree's edges ``(depth, key, n, context, state)`` from the counts
    ``(key, n)`` of symbols in their longest contexts. ``state`` holds the
    context's total and, in its last bits, how many symbols follow it."""
    levels = F.array(*[F.struct(F.lit(d).alias("depth"),
                                F.col("key").bitwiseAND(F.lit(_mask(d))).alias("key"))
                       for d in range(DEPTH + 1)])
    edges = (symbols.groupBy("key").agg(F.sum("n").alias("n")).select(F.explode(levels).alias("x"), "n").groupBy("x.depth", "x.key")
             .agg(F.sum("n").alias("n"))
             .withColumn("context", F.col("key").bitwiseAND(F.lit((1 << 8 * DEPTH) - 1))))
    totals = edges.groupBy("depth", "context").agg(F.sum("n").alias("total"),
                                                   F.count(F.lit(1)).alias("kinds"))
    edges = stored(edges.join(totals, ["depth", "context"]), "suffix-tree")

    shorter = F.lit(0)
    for d in range(1, DEPTH + 1):
        shorter = F.when(F.col("depth") == d, F.col("key").bitwiseAND(F.lit(_mask(d - 1)))
                         ).otherwise(shorter)
    parents = edges.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"),
                           (F.col("n") / F.col("total")).alias("expected"))
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected")))
    states = (edges.where("depth > 0").withColumn("parent", shorter)
              .join(parents, ["depth", "parent"])
              .groupBy("depth", "context").agg(gain.alias("gain")).where(F.col("gain") >= GAIN)
              .select("depth", "context").union(edges.where("depth = 0")
                                                .select("depth", "context").distinct()))
    state = F.shiftleft("total", KINDS_BITS).bitwiseOR(F.col("kinds")).alias("state")
    return edges.join(states, ["depth", "context"]).select("depth", "key", "n", "context", state)


def _scored(model: Callable[[], Model]) -> Callable:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its rare words."""
        m = model()
        seen, chances = np.zeros(0, np.int64), np.zeros(0)
        known_words, counts = m.words
        size = m.tokens + m.distinct + 1
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column(1)):
                data, starts = text_bytes(block)
                keys, begins = symbol_keys(data, starts)
                encoded = pa.array(keys).dictionary_encode()
                distinct, which = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
                at = np.searchsorted(seen, distinct)
                new = distinct[np.append(seen, -1)[at] != distinct]
                if len(new):
                    if len(seen) + len(new) > _CACHE:
                        seen, chances, new = seen[:0], chances[:0], distinct
                    order = np.argsort(both := np.append(seen, new), kind="stable")
                    chances = np.append(chances, m.log_probabilities(new))[order]
                    seen = both[order]
                    at = np.searchsorted(seen, distinct)
                scores = np.add.reduceat(chances[at][which], begins[:-1])
                rows = batch.column(3).slice(done, len(block)).to_numpy()
                if m.part:      # the first part of the tree brings all but the score
                    nothing = np.zeros(len(block), np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "row": rows, "word": pa.nulls(len(block), pa.int64()),
                        "id": pa.nulls(len(block), pa.int64()),
                        "trained": pa.nulls(len(block), pa.bool_()), "n_tokens": nothing,
                        "n_known": nothing, "base_score": np.zeros(len(block)), "score": scores})
                    done += len(block)
                    continue

                words = word_codes(data, starts, lower=True)
                codes, sizes = words.codes.view(np.int64), np.diff(words.bounds)
                text = np.repeat(np.arange(len(block)), sizes)
                c = _looked_up((known_words, counts), codes)
                ends = _looked_up((known_words, counts), np.array([END_TOKEN]))[0]
                common = c > 0
                base = np.bincount(text[common], np.log10((c[common] + 1) / size), len(block))
                known = np.bincount(text[common], minlength=len(block)) + (ends > 0)
                rare = ~common
                yield pa.RecordBatch.from_pydict({
                    "row": np.append(rows, rows[text[rare]]),
                    "word": np.append(mix(rows.astype(np.uint64)).view(np.int64), codes[rare]),
                    "id": pa.concat_arrays([batch.column(0).slice(done, len(block)),
                                            pa.nulls(rare.sum(), pa.int64())]),
                    "trained": pa.concat_arrays([batch.column(2).slice(done, len(block)),
                                                 pa.nulls(rare.sum(), pa.bool_())]),
                    "n_tokens": np.append(sizes + 1, np.zeros(rare.sum(), np.int64)),
                    "n_known": np.append(known, np.zeros(rare.sum(), np.int64)),
                    "base_score": np.append(base + np.log10((ends + 1) / size),
                                            np.zeros(rare.sum())),
                    "score": np.append(scores, np.zeros(rare.sum()))})
                done += len(block)
    return score


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every text by a model learnt from the rows where ``train`` holds.

    Returns a row per input row: its id, ``held_out``, ``n_tokens`` (words and
    an end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts with one added to each)
    and ``score`` (log10 probability by the suffix tree).

    Every context that tells enough is a state, so the tree grows with the
    training texts. A tree that is too large for a task's memory is split by the two
    nearest symbols of its contexts. Each part then scores the symbols after
    them in all texts, and the sum over the parts is the text's score. Frequent
    words fit in memory by their definition; all others meet their counts in a
    join, which Spark splits where a word is frequent in scored texts only.

    A null text is empty: one token, the end. A null in ``train`` counts as
    false. Repeated rows and ids each get their own row. Without training rows
    every symbol is as likely as any other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(train, F.lit(False)).alias("trained"))
    counts = stored(given.where("trained").select("text")
                    .mapInArrow(_count, "is_word boolean, key long, n long"), "suffix-tree")
    words = stored(counts.where("is_word").groupBy("key").agg(F.sum("n").alias("n")),
                   "suffix-tree")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tree = stored(grown_tree(counts.where("not is_word").select("key", "n")), "suffix-tree")
    parts = 1 + tree.count() // MOST_EDGES
    near = F.shiftright("key", 8 * (DEPTH - 2)).bitwiseAND(F.lit(0xFFFF))
    frequent = words.where((F.col("n") >= LEAST_SHARE * tokens) | (F.col("key") == END_TOKEN))
    frequent = _sorted(frequent.toArrow(), "key", "n")

    def scored_by(part: int) -> DataFrame:
        # Contexts of fewer than two symbols lead to those of every part.
        own = tree.where((F.col("depth") < 2) | (near % parts == part)).toArrow()
        levels = [own.filter(pc.equal(own["depth"], d)) for d in range(DEPTH + 1)]
        model = spark.sparkContext.broadcast(Model(
            tokens, distinct, frequent, [_sorted(x, "key", "n") for x in levels],
            [_sorted(x, "context", "state") for x in levels], part, parts))
        return given.select("id", "text", "trained", F.monotonically_increasing_id().alias("row")).mapInArrow(
            _scored(lambda: model.value),
            "row long, word long, id long, trained boolean, n_tokens long, n_known long, "
            "base_score double, score double")

    found = reduce(DataFrame.union, map(scored_by, range(parts)))
    is_text = F.col("n_tokens") > 0
    rare = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(tokens + distinct + 1)))
    return (found.join(words.withColumnRenamed("key", "word"), "word", "left")
            .groupBy("row").agg(
                F.max("id").alias(id_col), (~F.max("trained")).alias("held_out"),
                F.sum("n_tokens").alias("n_tokens"),
                F.sum(F.when(is_text, F.col("n_known")).otherwise(F.col("n").isNotNull().cast("long")))
                .alias("n_known"),
                F.lit(tokens).cast("long").alias("train_tokens"),
                F.sum(F.when(is_text, F.col("base_score")).when(F.col("word").isNotNull(), rare))
                .alias("base_score"),
                F.sum("score").alias("score"))
            .drop("row"))
