"""Aligning the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, compress
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.minhash import text_blocks
from stockflow.llm.packing import TOKENIZER_FILE, byte_level_encoding

PIECE_FILE = "piece_bpe_32k.model"
#: A pair of token ids is kept as one number; no vocabulary is this large.
PAIR_BASE = 1 << 20
#: The place of pieces whose tokens don't give back their bytes.
UNALIGNED = -1
_KNOWN_PIECES = 200_000
_BLOCK = 4_000_000   # bytes of text aligned at a time
# Neither tokenizer joins characters across a lone space before a letter,
# digit or underscore, so a text can be cut there.
_CUT = re.compile(r"(?<=[^ ]) (?=\w)")
_ODD_SPACES = re.compile(r"^ |  | $| [^\w ]")

ALIGNED = "n_a long, n_b long, groups string, pairs array<long>, times array<int>"


def common_places(short: np.ndarray, long: np.ndarray, starts: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i, j`` with ``short[i] == long[j]`` of two ascending arrays.

    A galloping intersection, for all values of ``short`` at a time: from its place
    in ``starts``, before which all of ``long`` is smaller, each takes steps of double
    length until it has passed its value, and a binary search in the last step
    finds it. So the cost follows the shorter array and the distance gone."""
    i = np.flatnonzero(short <= long[-1]) if len(long) else np.empty(0, np.int64)
    value, high, step = short[i], starts[i], 1
    low = high
    while (behind := long[high] < value).any():
        low = np.where(behind, high + 1, low)
        high = np.where(behind, np.minimum(high + step, len(long) - 1), high)
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        less = long[middle] < value
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    found = long[low] == value
    return i[found], low[found]


def _flat(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and how many each list has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), sizes


def _written(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray,
             last: np.ndarray) -> list[str]:
    """The groups of each piece as text. ``cuts_a`` and ``cuts_b`` say where groups
    end among the tokens, and ``last`` which groups are the last of a piece."""
    group_a = np.repeat(np.arange(len(cuts_a)), np.diff(cuts_a, prepend=0))
    group_b = np.repeat(np.arange(len(cuts_b)), np.diff(cuts_b, prepend=0))
    # A group's tokens of b follow those of a, and the next group follows both.
    place_a = np.arange(len(a)) + np.append(0, cuts_b)[group_a]
    place_b = np.arange(len(b)) + cuts_a[group_b]
    tokens, marks = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    tokens[place_a], tokens[place_b] = a, b
    marks[place_a[cuts_a - 1]] = 1
    marks[place_b[cuts_b - 1]] = np.where(last, 3, 2)
    items = pc.binary_join_element_wise(
        pa.array(tokens).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(marks)), "")
    ends = np.append(0, (cuts_a + cuts_b)[last]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), items), "").to_pylist()


class PieceAligner:
    """Aligned tokens of texts; each different piece between cuts is encoded
    and aligned once."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a = byte_level_encoding(path_a)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i)
                        else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.bytes_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.max_token_value + 1)]
        self.lengths_a = np.array([*map(len, self.bytes_a)])
        self.lengths_b = np.array([*map(len, self.bytes_b)])
        # A token with a space after other characters would reach over a cut.
        self.cuttable = not any(re.search(b"[^ ] ", x) for x in self.bytes_b)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.empty((0, 3), np.int64)   # tokens of a and of b, links
        self.links = np.empty(0, np.int64)

    def pieces(self, text: str) -> list[str]:
        if not self.cuttable:
            return [text]
        return _CUT.split(text) if _ODD_SPACES.search(text) else text.split(" ")

    def learn(self, pieces: list[str]) -> None:
        """Align pieces not met before, each with a space in front."""
        a = [self.a.encode_ordinary(" " + x) for x in pieces]
        b = self.b.encode(pieces, num_threads=1)
        read_a, read_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        whole = " ".join(["", *pieces]).encode()
        if not (b"".join(map(read_a, chain.from_iterable(a))) == whole
                == b"".join(map(read_b, chain.from_iterable(b)))):
            good = [b"".join(map(read_a, x)) == (" " + piece).encode() == b"".join(map(read_b, y))
                    for piece, x, y in zip(pieces, a, b, strict=True)]
            self.known.update(dict.fromkeys(compress(pieces, map(not_, good)), UNALIGNED))
            pieces, a, b = ([*compress(x, good)] for x in (pieces, a, b))
        if not pieces:
            return
        (a, n_a), (b, n_b) = _flat(a), _flat(b)
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        # Every token may gallop from the first one of its piece.
        if len(a) <= len(b):
            i, j = common_places(ends_a, ends_b, np.repeat(np.cumsum(n_b) - n_b, n_a))
        else:
            j, i = common_places(ends_b, ends_a, np.repeat(np.cumsum(n_a) - n_a, n_b))
        stops = np.searchsorted(i, np.cumsum(n_a) - 1)
        last = np.zeros(len(i), bool)
        last[stops] = True
        self.known.update(zip(pieces, range(len(self.groups), len(self.groups) + len(pieces)),
                              strict=True))
        self.groups += _written(a, b, i + 1, j + 1, last)
        links = np.diff(stops, prepend=-1)
        self.sizes = np.concatenate([self.sizes, np.column_stack([n_a, n_b, links])])
        self.links = np.append(self.links, a[i] * PAIR_BASE + b[j])

    def align(self, texts: Sequence[str | None]) -> dict[str, pa.Array]:
        """Columns :data:`ALIGNED` of the texts."""
        if len(self.known) > _KNOWN_PIECES:
            self._forget()
        cut = [self.pieces(x) if x else [] for x in texts]
        self.learn([*set().union(*cut).difference(self.known)])
        sizes, links = self.sizes, self.links
        starts = np.cumsum(sizes[:, 2]) - sizes[:, 2]
        totals, groups, pairs, times = [], [], [], []
        for pieces in cut:
            places = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
            if not len(places) or places.min() == UNALIGNED:
                totals.append((0, 0))
                groups.append("")
                places = places[:0]
            else:
                totals.append(sizes[places, :2].sum(axis=0))
                groups.append(";".join(map(self.groups.__getitem__, places.tolist())))
            lengths = sizes[places, 2]
            before = np.cumsum(lengths) - lengths
            inside = np.arange(lengths.sum()) - np.repeat(before, lengths)
            pair, n = np.unique(links[np.repeat(starts[places], lengths) + inside],
                                return_counts=True)
            pairs.append(pair)
            times.append(n)
        offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
        totals = np.array(totals, np.int64).reshape(-1, 2)
        return {"n_a": pa.array(totals[:, 0]), "n_b": pa.array(totals[:, 1]),
                "groups": pa.array(groups, pa.string()),
                "pairs": pa.ListArray.from_arrays(offsets, np.concatenate(pairs)),
                "times": pa.ListArray.from_arrays(offsets, np.concatenate(times).astype(np.int32))}


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> PieceAligner:
    return PieceAligner(path_a, path_b)


def _aligned(path_a: str, path_b: str) -> Callable:
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            done = 0
            for block in text_blocks(pc.fill_null(batch.column(1), ""), _BLOCK):
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).slice(done, len(block))} | aligner.align(block.to_pylist()))
                done += len(block)
    return align


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 folder: str | None = None) -> DataFrame:
    """Cut the tokens of a byte-level tokenizer (a) and of a piece tokenizer (b)
    into the smallest groups that cover the same bytes.

    Returns a row per document: its id, ``n_a`` and ``n_b`` (tokens), ``groups``
    (token ids such as ``a1,a2|b1;a3|b2,b3``), ``pairs`` (the different pairs of
    tokens that end together, as ``a * PAIR_BASE + b``) and ``times`` (how often
    each occurs there). Both tokenizers see the text with a space in front;
    strings of special tokens are ordinary text.

    ``folder`` holds both tokenizers' files and is the same on every machine; by
    default TOKENIZER_DIR names it. A null or empty text has no tokens. Nor has
    one whose tokens don't give back its bytes. Null and repeated ids are kept,
    a row each. An empty table gives no rows.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, PIECE_FILE)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_aligned(*paths), f"id long, {ALIGNED}").withColumnRenamed("id", id_col))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` ends together in all documents (``count``), and
    whether no other partner of its second token does so more often (``best``).

    Of two tokens that end together, the shorter is the end of the longer. So
    there are at most as many pairs as both vocabularies have bytes, about a
    million for 50,000 and 32,000 tokens, however many documents there are."""
    counts = (aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x"))
              .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("count")))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % PAIR_BASE))
    return counts.withColumn("best", F.col("count") == highest)


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links to the most frequent partner) and
    ``count_sum`` (over all links) to aligned documents, in place of ``pairs``
    and ``times``. ``counts`` comes from :func:`pair_counts`, which bounds its size.
    """
    known = counts.orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast(
        (known["pair"].to_numpy(np.int64), known["count"].to_numpy(np.int64),
         known["best"].to_numpy(bool)))
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times")]
    names = [f.name for f in kept]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = shared.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            place = np.searchsorted(pair, pairs.flatten().to_numpy())
            ends = np.append(0, np.cumsum(pc.list_value_length(pairs).to_numpy()))
            columns = {name: batch.column(name) for name in names}
            for name, value in (("n_links", times), ("n_best", times * best[place]),
                                ("count_sum", times * count[place])):
                columns[name] = np.diff(np.append(0, np.cumsum(value, dtype=np.int64))[ends])
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(score, f"{schema}, n_links long, n_best long, count_sum long")
