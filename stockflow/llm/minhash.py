"""Near-duplicate documents by min-max hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.cells import deal_cells, each_cell, gathered, link_batch, roots
from stockflow.llm.components import connected_components
from stockflow.llm.storage import stored
from stockflow.llm.wordcodes import mix, text_bytes, windows, word_codes

PERMUTATIONS = 60   # each gives a smallest and a largest value
BAND = 5            # values in a band
# Signatures that agree less than this much below the wanted similarity are
# told apart without reading the texts; that is over five standard deviations.
MARGIN = 0.2
_BLOCK = 2_000_000  # bytes of text turned into word codes at a time

_FACTORS = mix(np.arange(1000, 1000 + PERMUTATIONS, dtype=np.uint64)) | np.uint64(1)


def text_blocks(texts: pa.Array, size: int = _BLOCK) -> Iterator[pa.Array]:
    """The texts in runs of a few MB, so that scratch arrays stay small."""
    starts = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + size, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle codes of each text. A text of fewer words
    than ``width`` has its whole sequence as its one shingle."""
    for block in text_blocks(texts):
        for codes in word_codes(*text_bytes(block), lower=True).each():
            if 0 < len(codes) < width:
                yield windows(codes, len(codes)) ^ np.uint64(len(codes))
            else:
                yield np.unique(windows(codes, width))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), 2048):
        values = shingles[at:at + 2048, None] * _FACTORS
        np.minimum(low, values.min(0), out=low)
        np.maximum(high, values.max(0), out=high)
    return np.stack([low, high], 1).ravel()


def _sketches(width: int) -> Callable[[pa.Array], pa.Array]:
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, bands, marks = [], [], [], []
        salt = mix(np.arange(BAND, dtype=np.uint64)) | np.uint64(1)
        step = np.arange(2 * PERMUTATIONS // BAND, dtype=np.uint64)
        for shingles in shingle_sets(texts, width):
            sizes.append(len(shingles))
            digests.append(mix(shingles).sum().tobytes() + shingles.sum().tobytes())
            if not len(shingles):
                bands.append([])
                marks.append(b"")
                continue
            values = mix(signature(shingles))
            keys = mix((values.reshape(-1, BAND) * salt).sum(1) + step)
            bands.append(keys.view(np.int64))
            marks.append((values >> np.uint64(56)).astype(np.uint8).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
            ["n_shingles", "digest", "bands", "marks"])
    return sketch


def _alike(similarity: int) -> Callable:
    """Links members whose signatures agree nearly as much as wanted."""
    least = (similarity / 100 - MARGIN) * 2 * PERMUTATIONS

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in each_cell(batches):
            marks = np.frombuffer(b"".join(cell["marks"].to_pylist()), np.uint8
                                  ).reshape(cell.num_rows, -1)
            root = roots(len(marks), lambda i, m=marks: (m == m[i]).sum(1) >= least)
            yield link_batch(cell["id"].to_numpy(), root)
    return compare


def _confirmed(width: int, similarity: int) -> Callable:
    """Links members whose full sets of shingles are similar enough."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in each_cell(batches):
            every = list(shingle_sets(pa.concat_arrays(cell["text"].chunks), width))
            sizes = np.array([len(x) for x in every])
            ids = cell["id"].to_numpy()[sizes > 0]
            sets, sizes = [x for x in every if len(x)], sizes[sizes > 0]
            if not sets:
                continue
            starts = np.cumsum(sizes) - sizes
            known, places = np.unique(np.concatenate(sets), return_inverse=True)
            marked = np.zeros(len(known), np.int64)

            def near(i: int, places=places, marked=marked, starts=starts,
                     sizes=sizes) -> np.ndarray:
                own = places[starts[i]:starts[i] + sizes[i]]
                marked[own] = 1
                common = np.add.reduceat(marked[places], starts)
                marked[own] = 0
                return 100 * common >= similarity * (sizes + sizes[i] - common)

            yield link_batch(ids, roots(len(sets), near))
    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, similarity: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``similarity`` percent.

    Returns a row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept`` (true for that document).
    Words ignore the case of A-Z; shingles are ``width`` words long.

    Documents with equal sets count as one from the start. Each permutation
    gives two signature values, its smallest and its largest; documents that
    agree in a band of values are compared by signature, and groups that
    pass are compared by their full sets, each document being sent once.

    A null or blank text has no shingles and links with nothing. A row without
    an id is kept and links with nothing. Rows that repeat an id count as one
    document: each gets that id's component. An empty table gives no rows.
    """
    sketch = F.arrow_udf(
        _sketches(width),
        "n_shingles long, digest binary, bands array<long>, marks binary").asNondeterministic()
    sketches = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), sketch(text_col).alias("s"))
        .select("id", "s.*"), "near-duplicates")
    full = sketches.where("n_shingles > 0 and id is not null")
    firsts = full.groupBy("digest").agg(F.min("id").alias("first"))
    apart = sketches.join(firsts, F.col("id") == F.col("first"), "left_semi").where(
        "n_shingles > 0").dropDuplicates(["id"])

    banded = apart.select("id", F.explode("bands").alias("key"))
    dealt = deal_cells(banded, F.lit(2 * PERMUTATIONS + 60))
    alike = (gathered(dealt.join(apart.select("id", "marks"), "id"))
             .mapInArrow(_alike(similarity), "a long, b long"))
    groups = connected_components(alike)
    groups = groups.union(groups.select("component", "component").distinct())

    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    grouped = stored(texts.join(groups, "node").select(
        F.col("component").alias("key"), F.col("node").alias("id"), "text"), "near-duplicates")
    # A set takes up to about twice the bytes of its text.
    dealt = deal_cells(grouped.where("text is not null"), 2 * F.octet_length("text"))
    links = gathered(dealt).mapInArrow(_confirmed(width, similarity), "a long, b long")
    linked = connected_components(links)

    of_first = firsts.join(linked, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    found = (sketches.join(of_first, "digest", "left")
             .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component"))))
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
