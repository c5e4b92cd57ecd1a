"""Packing documents into training sequences: concatenate and cut."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.minhash import text_blocks
from stockflow.llm.storage import stored

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
ID_BYTES = 4
_KNOWN_PIECES = 300_000
_BLOCK = 8_000_000   # bytes of text encoded at a time
# How byte-level BPE tokenizers split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")

# A space before anything but a letter, digit, mark or symbol may belong to a
# longer run of white space, which the tokenizer treats as a whole.
_LONE_SPACES = r" [^\pL\pN\pP\pS]"


class WordEncoder:
    """Token ids of whole batches of texts.

    The tokenizer never joins characters across a single space before a
    visible character, so a text can be cut there and each different piece
    encoded once. Texts with other spacing are encoded in one piece.
    """

    def __init__(self, path: str) -> None:
        self.encoding = byte_level_encoding(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        # Ids of all known pieces in a row, piece 0 being the end token.
        self.ids = np.array([END_ID], np.int32)
        self.starts = np.array([0, 1])

    def _places(self, pieces: list[str]) -> np.ndarray:
        known = self.known
        new = [x for x in dict.fromkeys(pieces) if x not in known]
        if new:
            plain, special = self.encoding.encode_ordinary, self.encoding.special_tokens_set
            ids = [self.encoding.encode(x, allowed_special="all")
                   if any(s in x for s in special) else plain(x) for x in new]
            known.update(zip(new, range(len(self.starts) - 1, len(self.starts) + len(new)),
                             strict=False))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([*map(len, ids)]))
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array, ended: np.ndarray | None = None) -> pa.Array:
        """The ids of each text and then :data:`END_ID`, as little-endian 32-bit
        numbers in a row. Only texts that are ``ended`` (by default all) get
        the end token."""
        if ended is None:
            ended = np.ones(len(texts), bool)
        if len(self.known) > _KNOWN_PIECES:
            self._forget()
        texts = pc.fill_null(texts, "").cast(pa.string())
        whole = pc.match_substring_regex(texts, _LONE_SPACES)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds = cut.offsets.to_numpy().astype(np.int64)
        words = cut.flatten().dictionary_encode()
        place = self._places([" " + x for x in words.dictionary.to_pylist()])[
            words.indices.to_numpy()]
        firsts = pc.if_else(whole, texts, cut.flatten().take(pa.array(bounds[:-1])))
        place[bounds[:-1]] = self._places(firsts.to_pylist())

        place = np.insert(place, bounds[1:][ended], 0)
        lengths = np.diff(self.starts)[place]
        stops = np.cumsum(lengths)
        shift = (self.starts[place] - stops + lengths).astype(np.int32)
        ids = self.ids[np.arange(stops[-1], dtype=np.int32) + np.repeat(shift, lengths)]
        ends = stops[bounds[1:] + np.cumsum(ended) - 1]
        offsets = np.append(0, ends * ID_BYTES).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<i4"))])


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a JSON file, whose token ids follow the
    order of its merges. The tiktoken library encodes single words with it
    several times faster than the library that the file is for."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Bytes that aren't printable Latin-1 are written as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return tiktoken.Encoding(
        path, pat_str=SPLIT, special_tokens={x["content"]: x["id"] for x in content["added_tokens"]},
        mergeable_ranks={bytes(of[c] for c in token): i
                         for token, i in content["model"]["vocab"].items()})


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _tokenized(path: str) -> Callable:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Token ids of each text, and how many this task has had before."""
        encoder, part, before = _encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column(1), _BLOCK):
                ended = batch.column(2).slice(done, len(block))
                tokens = encoder.encode(block, ended.to_numpy(zero_copy_only=False))
                sizes = pc.binary_length(tokens).to_numpy().astype(np.int64) // ID_BYTES
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).slice(done, len(block)),
                    "part": np.full(len(block), part), "before": before + ends - sizes,
                    "tokens": tokens})
                before += int(ends[-1])
                done += len(block)
    return tokenize


def pack_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               length: int = 2048, tokenizer: str | None = None,
               end_col: str | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Lay all texts end to end and cut the row of tokens every ``length``.

    Returns a row per piece: the document's id, ``start`` (its tokens before
    the piece), ``tokens`` (the ids as little-endian 32-bit numbers in a row, as
    training jobs map them into memory), ``doc_tokens`` (all of the document),
    ``sequence_id`` and ``offset`` (where the piece lies in that sequence).
    Every document ends with token 1. Only the last sequence may be short.

    Where rows are parts of documents, the boolean ``end_col`` says which are
    the last of theirs; only those get the end token. Texts lie in the order of
    the columns ``order``, or without any as they are read.

    The first pass stores the tokens and each task's total; sums over those
    totals place every task in the whole row. The second pass cuts at fixed
    places, so a document across a border gives a piece on either side.

    ``tokenizer`` is a file for the tokenizers library; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, which every
    machine must have. A null or empty text is its end token alone. Rows with
    null or repeated ids are packed like all others. An empty table gives no
    rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ended = F.coalesce(F.col(end_col), F.lit(True)) if end_col else F.lit(True)
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        ended.alias("ended"), *[F.col(c).alias(f"_{c}") for c in order])
    if order:
        by = [f"_{c}" for c in order]
        given = given.repartitionByRange(*by).sortWithinPartitions(*by).drop(*by)
    texts = stored(given.mapInArrow(
        _tokenized(path), "id long, part long, before long, tokens binary"), "packing")
    size = F.floor(F.octet_length("tokens") / ID_BYTES)
    # One row for each task of the first pass, so small enough to broadcast.
    totals = texts.groupBy("part").agg(F.max(F.col("before") + size).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("at"))
    at = F.col("at") + F.col("before")
    placed = texts.join(F.broadcast(places), "part").where(size > 0).select(
        "id", "tokens", at.alias("at"), size.alias("doc_tokens"))

    def piece(sequence):
        start = F.greatest(sequence * length, F.col("at"))
        end = F.least((sequence + 1) * length, F.col("at") + F.col("doc_tokens"))
        return F.struct(
            (start - F.col("at")).alias("start"),
            F.substr("tokens", ((start - F.col("at")) * ID_BYTES + 1).cast("int"),
                     ((end - start) * ID_BYTES).cast("int")).alias("tokens"),
            sequence.alias("sequence_id"), (start - sequence * length).alias("offset"))

    sequences = F.sequence(F.floor(F.col("at") / length),
                           F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))
    return placed.select("id", "doc_tokens", F.explode(F.transform(sequences, piece)).alias("p")
                         ).select(F.col("id").alias(id_col), "p.start", "p.tokens", "doc_tokens",
                                  "p.sequence_id", "p.offset")
