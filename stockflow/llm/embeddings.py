"""Near-duplicate embeddings by random-hyperplane hashing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.cells import deal_cells, each_cell, gathered, roots
from stockflow.llm.components import connected_components
from stockflow.llm.storage import stored

MISSED = 1e-4      # chance that a pair just at the threshold shares no bucket
BUCKET_ROWS = 16   # vectors to a bucket, if they were spread evenly
_PAIRS = 4_000_000   # cosines in memory at a time


def hash_tables(vectors: int, cosine: float) -> tuple[int, int]:
    """Bits of a hash and number of tables for so many vectors.

    Two vectors at an angle fall on the same side of a random hyperplane with
    probability ``1 - angle / pi``. Longer hashes keep buckets small as the
    table grows; more tables keep the chance of a miss at :data:`MISSED`.
    """
    bits = min(32, max(6, math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS + 1))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(MISSED) / math.log1p(-same)))


def _hashes(bits: int, tables: int, seed: int) -> Callable[[pa.Array], pa.Array]:
    weights = 1 << np.arange(bits, dtype=np.uint64)

    def codes(vectors: pa.Array) -> pa.Array:
        out = []
        planes: dict[int, np.ndarray] = {}
        for vector in vectors:
            x = np.asarray(vector.values, np.float64)
            if len(x) not in planes:
                planes[len(x)] = np.random.default_rng([seed, len(x)]).standard_normal(
                    (tables * bits, len(x)))
            side = (planes[len(x)] @ x > 0).reshape(tables, bits)
            out.append((side @ weights).astype(np.uint32).tobytes())
        return pa.array(out, pa.binary())
    return codes


def _keys(codes: pa.Array, sizes: pa.Array) -> pa.Array:
    """Bucket of each table; vectors of different lengths never share one."""
    out = []
    for code, size in zip(codes.to_pylist(), sizes.to_pylist(), strict=True):
        values = np.frombuffer(code, np.uint32).astype(np.int64)
        out.append(((np.arange(len(values)) << 32) + values) ^ (size << 48))
    return pa.array(out, pa.list_(pa.int64()))


def _compared(cosine: float) -> Callable:
    """Exact cosines within each cell. A pair that shares buckets of several
    tables is taken from the first of them only."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in each_cell(batches):
            n = cell.num_rows
            ids, own = cell["id"].to_numpy(), cell["own"].to_numpy()
            weight, table = cell["copies"].to_numpy(), cell["at"][0].as_py()
            x = np.array(cell["vector"].combine_chunks().flatten(), np.float64).reshape(n, -1)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.sqrt((x * x).sum(1, keepdims=True))
            parted = cell["low"][0].as_py() != cell["high"][0].as_py()
            codes = np.frombuffer(b"".join(cell["codes"].to_pylist()), np.uint32).reshape(n, -1)
            links = np.zeros(n, np.int64)
            packed = np.zeros((n, (n + 7) // 8), np.uint8)   # a bit for each pair
            step = max(1, _PAIRS // n)
            for first in range(0, n, step):
                rows = np.arange(first, min(first + step, n))
                near = x[first:first + step] @ x.T >= cosine
                near[rows - first, rows] = False
                if parted:
                    near &= own[rows, None] != own
                a, b = np.nonzero(near)
                for at in range(0, len(a) if table else 0, 100_000):
                    i, j = a[at:at + 100_000], b[at:at + 100_000]
                    seen = (codes[rows[i], :table] == codes[j, :table]).any(1)
                    near[i[seen], j[seen]] = False
                links[rows] = near @ weight
                packed[rows] = np.packbits(near, axis=1)
            root = roots(n, lambda i, bits=packed, n=n: np.unpackbits(bits[i], count=n).view(bool))
            some = links > 0
            yield pa.RecordBatch.from_pydict(
                {"a": ids[some], "b": ids[root[some]], "links": links[some]})
    return compare


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95, seed: int = 0) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them.

    Returns a row per vector: its id, ``n_links`` (other vectors that it links
    with), ``component_id`` (the smallest id that links lead to) and ``kept``
    (true for that vector).

    Equal vectors are compared once and counted as often as they occur. The
    others meet in the buckets of several hash tables, where their cosine is
    computed in double precision.

    Vectors that are null, empty, zero or hold a null, NaN or infinite number
    link with nothing, nor do vectors of different lengths. A row without an
    id is kept and links with nothing. Rows that repeat an id are other
    vectors with that id: they count as links, and each gets a row.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.col("id").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    given = given.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = stored(
        given.where("usable").groupBy("vector").agg(F.min("id").alias("id"),
                                                    F.count(F.lit(1)).alias("copies")),
        "near-vectors")
    bits, tables = hash_tables(classes.count(), cosine)
    hashed = stored(
        classes.withColumn("codes", F.arrow_udf(_hashes(bits, tables, seed), "binary")("vector")),
        "near-vectors")
    buckets = hashed.select(
        "id", F.posexplode(F.arrow_udf(_keys, "array<long>")("codes", F.size("vector")))
        .alias("at", "key"))
    dealt = deal_cells(buckets, F.lit(512)).join(hashed, "id")
    found = stored(gathered(dealt).mapInArrow(_compared(cosine), "a long, b long, links long"),
                   "near-vectors")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select("a", "b"))
    result = (classes.join(links, F.col("id") == F.col("a"), "left")
              .join(linked, F.col("id") == F.col("node"), "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    clean = F.when(F.col("usable"), F.col("vector"))
    component = F.coalesce("component_id", "id")
    return given.withColumn("vector", clean).join(result, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
