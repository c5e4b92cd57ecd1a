"""Repeated passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np

from stockflow.llm.repetition import covered, repeat_lengths, repetition_rules


def test_repeat_lengths_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.randrange(rng.choice([1, 2, 5, 40])) for _ in range(rng.randrange(30))]
        n = len(words)
        expected = [max([k for j in range(n) if j != i for k in range(n - max(i, j) + 1)
                         if words[i:i + k] == words[j:j + k]], default=0) for i in range(n)]
        lengths = repeat_lengths(np.array(words, np.uint64))
        assert lengths.tolist() == expected
        spans = {w for i, k in enumerate(expected) if k >= 3 for w in range(i, i + k)}
        assert covered(lengths, 3) == len(spans)


def test_measures_and_verdicts(spark):
    prose = " ".join(f"w{i}" for i in range(300))
    passage = " ".join(f"p{i}" for i in range(120))
    texts = [None, "", " \t\n", "É# a|b\n\n a\na\na ", prose, prose + "\n" + passage + " x " + passage,
             "one two three four " * 40, prose.replace("w7 ", "w7 "), " ".join(["x y"] * 20_000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, quality string")
    got = {r.doc_id: r.quality for r in repetition_rules(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {x for x in runs if runs.count(x) > 1} if len(runs) < 1000 else set(runs)
        repeated = {w for k, x in enumerate(runs) if x in twice for w in range(k, k + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert got[i].n_words == len(words)
        assert got[i].word_chars == sum(map(len, words))
        assert got[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].n_repeat_words == len(repeated)
    assert [got[i].kept for i in range(len(texts))] == [
        False, False, False, False, True, False, False, True, False]
    assert [got[i].longest_repeat for i in (4, 5)] == [0, 120]
    assert repetition_rules(docs.limit(0)).count() == 0
