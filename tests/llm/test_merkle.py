"""The manifest against a tree that is built level by level in one place."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stockflow.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root above the nodes, and each one's proof."""
    proofs: list[list] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            proofs[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 3])))
            at[i] = place // 3
        nodes = [hashed(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def leaf(row) -> str:
    return hashed(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])


def expected(rows):
    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0], leaf(row)))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        by_source[s].sort(key=lambda x: (x[0] is not None, x))
        trees[s] = tree([x for _, x in by_source[s]])
    root, above = tree([trees[s][0] for s in sources])
    for s, upper in zip(sources, above, strict=True):
        for (key, x), proof in zip(by_source[s], trees[s][1], strict=True):
            yield key, x, trees[s][0], root, proof + upper


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rng = random.Random(levels)
    sizes = {"a": 1, "é": 2, None: 3, "": 4, "b": 9, "B": 10, "hot": 130}
    rows = [(i * 7, s, rng.choice([None, "", "ñ\nx", f"text {i}"]))
            for s, n in sizes.items() for i in range(n)]
    rows += [(14, "hot", "again"), (14, "hot", "again"), (None, "b", "no key")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn(
        "leaf", F.lit("a column with a clashing name")).repartition(5)
    got = merkle.merkle_manifest(docs, COLUMNS).withColumn(
        "folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    found = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in got)
    assert found == sorted((str(k), *x) for k, *x in expected(rows))
    assert all(r.folded == r.root for r in got)


def test_one_row_none_and_a_changed_text(spark):
    docs = spark.createDataFrame([(1, None, "a\nb")], "doc_id long, source string, text string")
    docs = docs.withColumn("seen", merkle.row_digest(["doc_id", "source", F.lit("ab")]))
    only = merkle.merkle_manifest(docs, COLUMNS, carry=["seen"]).first()
    assert only.leaf == only.subroot == only.root == leaf((1, None, "a\nb"))
    assert only.proof == [] and only.seen != only.root
    assert merkle.merkle_manifest(docs.limit(0), COLUMNS).count() == 0
