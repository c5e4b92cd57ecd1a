"""Mixtures and shards, checked by what must hold for any draw."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stockflow.llm.mixing import BLOCK_WORDS, draw_counts, mix_sources, permuted, target_sizes
from stockflow.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_targets_share_the_excess():
    assert target_sizes({"a": 100, "b": 100}, {"a": 1, "b": 3}) == {"a": 50, "b": 150}
    got = target_sizes({"a": 10, "b": 400, "c": 390}, {"a": 2, "b": 1, "c": 1})
    assert got == {"a": 30, "b": 385, "c": 385}
    assert target_sizes({"a": 0}, {"a": 1}) == {"a": 0}


def test_counts_add_up():
    wanted = {"a": 1000, None: 7, "b": 0, "c": 333}
    total = Counter()
    for d in draw_counts(wanted, 8, random.Random(1)):
        assert d.before == total[d.source]
        total[d.source] += d.n
    assert total == Counter(wanted)


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(5)).alias("x")).collect()
        assert sorted(r.x for r in got) == list(range(n))


def test_mixture(spark):
    rng = random.Random(3)
    rows = [(None, "lone  words", "a", 1), (1, None, "a", 2), (2, " \n", "b", 3), (3, "x", None, 4)]
    for i in range(4, 160):
        text = "".join(f"w{k}" + rng.choice([" ", "\n\n", "\t "]) for k in range(rng.randrange(400)))
        rows.append((i, text, "a" if i % 3 else rng.choice(["b", "c", None]), i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long")
    mixed, sources = mix_sources(docs)
    targets = {r.source: r for r in sources.collect()}
    pieces = mixed.collect()
    taken, by_doc = Counter(), defaultdict(set)
    of = {r[0]: r for r in rows}
    for p in pieces:
        taken[p.source] += p.n_words
        assert p.source == of[p.doc_id][2]
        words = re.findall(r"\S+", of[p.doc_id][1])
        assert p.text.split() == words[p.first_word:p.first_word + p.n_words]
        by_doc[p.doc_id].add((p.first_word, p.text))
    for source, r in targets.items():
        assert r.source_size == sum(len((x[1] or "").split()) for x in rows if x[2] == source)
        assert abs(taken[source] - r.target) <= 3 * BLOCK_WORDS
    used = Counter()
    for p in pieces:
        used[p.doc_id, p.first_word] += 1
    assert max(used.values()) <= 3
    whole = [i for i, x in by_doc.items() if "".join(t for _, t in sorted(x)) == of[i][1]]
    assert len(whole) > 50
    places = sorted((p.shard, p.slot) for p in pieces)
    assert {s for s, _ in places} == set(range(8))
    again, _ = mix_sources(docs, texts=False)
    assert sorted((p.shard, p.slot) for p in again.collect()) == places
    assert mix_sources(docs.limit(0))[0].count() == 0


def test_hypergeometric_counts():
    rng = random.Random(9)
    draws = [hypergeometric(10, 6, 14, rng) for _ in range(20_000)]
    assert min(draws) == 0 and max(draws) <= 6
    assert abs(sum(draws) / len(draws) - 3) < 0.05
    assert abs(sum((x - 3) ** 2 for x in draws) / len(draws) - 10 * 0.3 * 0.7 * 10 / 19) < 0.06
    assert hypergeometric(5, 0, 9, rng) == 0 and hypergeometric(5, 5, 0, rng) == 5
    parts = [0, 1, 50, 1000, 3]
    matrix = communication_matrix(parts, 8, rng)
    assert [sum(r) for r in matrix] == parts
    assert {sum(c) for c in zip(*matrix, strict=True)} <= {131, 132}


def test_shards(spark):
    rows = [(None, None, 5)] * 40 + [(i, "same", i) for i in range(5001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(7)
    got = shuffle_into_shards(docs).collect()
    assert sorted(str((r.doc_id, r.text)) for r in got) == sorted(str(r[:2]) for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [630] * 7 + [631]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    first = [r.doc_id for r in got if r.shard == 0 and r.doc_id is not None]
    assert 2200 < sum(first) / len(first) < 2800
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_long_blocks_say_where_documents_end(spark):
    docs = spark.createDataFrame([(i, "word " * (300 * i), "a") for i in range(1, 6)],
                                 "doc_id long, text string, source string")
    pieces = mix_sources(docs, block_words=1000)[0].collect()
    assert max(p.n_words for p in pieces) == 1000
    assert all(p.ends == (p.first_word + p.n_words == 300 * p.doc_id) for p in pieces)
