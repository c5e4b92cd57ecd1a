"""Near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stockflow.llm.embeddings import near_vectors
from stockflow.llm.minhash import near_duplicates


def components(n: int, linked) -> list[int]:
    of = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and of[i] != of[j]:
                low, high = sorted((of[i], of[j]))
                of = [low if x == high else x for x in of]
    return of


def shingles(text: str | None, width: int) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize("width", [4, 5])
def test_documents_match_brute_force(spark, width):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    texts: list[str | None] = [None, "", " \n\t", "Alpha", "alpha", "alpha beta", "ALPHA  beta\n",
                               "É a b c d", "é a b c d", "word " * 3000]
    for _ in range(12):
        text = [word() for _ in range(rng.choice([6, 40, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(" ".join(text).upper() if rng.random() < 0.2 else " ".join(text))
            for _ in range(len(text) // 40):
                text[rng.randrange(len(text))] = word()
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string, key long")
    sets = [shingles(t, width) for t in texts]
    expected = components(len(sets), lambda i, j: bool(sets[i]) and bool(sets[j]) and
                          100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    got = {r.doc_id: r for r in near_duplicates(docs, width=width).collect()}
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(sets))] == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_documents_without_rows_or_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 4 and all(r.kept for r in got)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7,
            [float("inf")] * 8, [1.0, 2.0], [2.0, 4.0]]
    for _ in range(30):
        x = rng.standard_normal(8)
        for _ in range(rng.integers(1, 12)):
            rows.append((x * rng.choice([1, 3])).astype(np.float32).tolist())
            if rng.random() < 0.7:
                x = x + rng.standard_normal(8) * 0.12
    usable = [r is not None and len(r) > 0 and None not in r and bool(np.isfinite(r).all())
              and any(r) for r in rows]

    def linked(i: int, j: int) -> bool:
        if not (usable[i] and usable[j] and len(rows[i]) == len(rows[j])):
            return False
        a, b = np.array(rows[i]), np.array(rows[j])
        return a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.95

    n = len(rows)
    table = spark.createDataFrame([(i, r, i) for i, r in enumerate(rows)],
                                  "vec_id long, embedding array<float>, id long")
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    assert len(got) == n
    assert [got[i].n_links for i in range(n)] == [
        sum(linked(i, j) for j in range(n) if j != i) for i in range(n)]
    assert [got[i].component_id for i in range(n)] == components(n, linked)
    assert near_vectors(table.limit(0)).collect() == []


def test_one_large_group_of_close_vectors(spark):
    """Thousands of vectors that meet in the same buckets keep all their links."""
    rng = np.random.default_rng(8)
    given = rng.standard_normal(16) + 0.16 * rng.standard_normal((5000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(given)],
                                  "vec_id long, embedding array<double>")
    unit = given / np.linalg.norm(given, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    assert len(got) == len(given)
    found = sum(r.n_links for r in got.values())
    assert all(r.n_links <= expected[i] for i, r in got.items())
    assert expected.sum() > 1_000_000 and found >= 0.9999 * expected.sum()
    assert {got[i].component_id for i in range(len(given)) if expected[i]} == {0}
