"""Scores against a plain count of tokens, and against held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow.llm import suffix_tree
from stockflow.llm.suffix_tree import DEPTH, GAIN, KINDS_BITS, score_texts


def tokens(text: str | None) -> list:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w)
            for w in (text or "").split()] + [None]


def test_scores(spark):
    rng = random.Random(2)
    syllables = ["tha", "ou", "ren", "ti", "Éa", "st"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.choice([1, 2, 3])))
    texts = [" ".join(word() for _ in range(rng.randrange(1, 120))) for _ in range(120)]
    texts += [None, "", " \n ", "Tha tha\n\nTHA", "zz " * 9000, texts[0]]
    rows = [(i // 2 * 2 if i < 4 else i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    train = F.col("n") % 5 != 0
    got = score_texts(docs, train).collect()
    assert len(got) == len(texts)

    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in tokens(t))
    size = counts.total() + len(counts) + 1
    expected = sorted(
        (i // 2 * 2 if i < 4 else i, len(tokens(t)), sum(w in counts for w in tokens(t)),
         i % 5 == 0, round(sum(math.log10((counts[w] + 1) / size) for w in tokens(t)), 6))
        for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.held_out, round(r.base_score, 6))
                  for r in got) == expected
    assert {r.train_tokens for r in got} == {counts.total()}
    held = [r for r in got if r.held_out]
    assert all(r.score < 0 for r in got)
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_chances_of_the_next_symbol_sum_to_one(spark):
    import numpy as np

    from stockflow.llm.suffix_tree import Model, symbol_keys

    root = (np.array([65 << 8 * DEPTH, 66 << 8 * DEPTH]), np.array([3, 1]))
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    model = Model(0, 0, none, [root] + [none] * DEPTH,
                  [(np.array([0]), np.array([4 << KINDS_BITS | 2]))] + [none] * DEPTH)
    every = np.arange(256) << 8 * DEPTH
    assert abs((10 ** model.log_probabilities(every)).sum() - 1) < 1e-9
    keys, begins = symbol_keys(np.frombuffer(b"Ab  cd", np.uint8), np.array([0, 2, 2, 6]))
    assert (keys >> 8 * DEPTH).tolist() == list(b"ab \n\ncd \n")
    assert begins.tolist() == [0, 4, 5, 9]
    assert keys[5] == int.from_bytes(b"c" + b"\n" * DEPTH, "big")


def in_context(text: str | None):
    """Every symbol of a text after each of its contexts, the shortest first."""
    symbols = b"".join(w.encode() + b" " for w in tokens(text)[:-1]) + b"\n"
    padded = b"\n" * DEPTH + symbols
    for i, symbol in enumerate(symbols):
        yield symbol, [padded[i + DEPTH - d:i + DEPTH] for d in range(DEPTH + 1)]


@pytest.mark.parametrize("edges", [suffix_tree.MOST_EDGES, 300])
def test_scores_match_a_plain_tree(spark, monkeypatch, edges):
    monkeypatch.setattr(suffix_tree, "MOST_EDGES", edges)       # the second tree has many parts
    rng = random.Random(7)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 6))) for _ in range(30)]
    texts = [" ".join(rng.choices(words, range(30), k=rng.randrange(60))) for _ in range(80)] + [None, "new"]
    counts: dict = {}
    for text in texts[::2]:
        for symbol, contexts in in_context(text):
            for c in contexts:
                counts.setdefault(c, Counter())[symbol] += 1

    def gain(c: bytes) -> float:
        own, shorter = counts[c], counts[c[1:]]
        return sum(n * math.log(n / own.total() * shorter.total() / shorter[s]) for s, n in own.items())

    states = {c for c in counts if not c or gain(c) >= GAIN}
    assert len({len(c) for c in states}) > 3

    def score(text: str | None) -> float:
        found = 0.0
        for symbol, contexts in in_context(text):
            p = 1 / 256
            for c in contexts:
                if c in states:
                    p = (counts[c][symbol] + len(counts[c]) * p) / (counts[c].total() + len(counts[c]))
            found += math.log10(p)
        return found

    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    assert len(got) == len(texts)
    assert all(math.isclose(got[i], score(t), rel_tol=1e-9) for i, t in enumerate(texts))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    got = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert sorted(r.n_tokens for r in got) == [1, 3] and all(r.held_out for r in got)
    assert all(r.n_known == 0 and r.base_score == 0 for r in got)
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
