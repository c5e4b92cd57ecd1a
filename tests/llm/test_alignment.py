"""Aligned tokens against a plain comparison of all token ends."""

from __future__ import annotations

import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from stockflow.llm.alignment import (
    PIECE_FILE,
    align_tokens,
    common_places,
    pair_counts,
    score_links,
)
from stockflow.llm.packing import TOKENIZER_FILE, byte_level_encoding

FOLDER = os.environ["TOKENIZER_DIR"]


def test_galloping_intersection():
    rng = random.Random(3)
    for _ in range(2000):
        short = sorted(rng.sample(range(60), rng.randrange(20)))
        long = sorted(rng.sample(range(60), rng.randrange(60)))
        starts = [rng.randint(0, max(0, min(bisect_left(long, x), len(long) - 1))) for x in short]
        i, j = common_places(*(np.array(x, np.int64) for x in (short, long, starts)))
        both = set(short) & set(long)
        assert [*zip(i.tolist(), j.tolist())] == [
            (i, long.index(x)) for i, x in enumerate(short) if x in both]


def aligned_plainly(texts):
    """Groups of each whole text, found by comparing sets of byte ends."""
    a = Tokenizer.from_file(os.path.join(FOLDER, TOKENIZER_FILE))
    a.encode_special_tokens = True
    known = byte_level_encoding(os.path.join(FOLDER, TOKENIZER_FILE))
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_FILE))

    def ended(tokens, read):
        ends, text = [], b""
        for x in tokens:
            text += read(x)
            ends.append(len(text))
        return ends, text

    def read_b(x):
        piece = b.id_to_piece(x)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(x) else piece.replace("▁", " ").encode()

    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        (ends_a, bytes_a), (ends_b, bytes_b) = (ended(ids_a, known.decode_single_token_bytes),
                                                ended(ids_b, read_b))
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            yield 0, 0, []
            continue
        groups, start = [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            groups.append(([x for x, e in zip(ids_a, ends_a, strict=True) if start < e <= end],
                           [x for x, e in zip(ids_b, ends_b, strict=True) if start < e <= end]))
            start = end
        yield len(ids_a), len(ids_b), groups


def test_documents_match_a_plain_comparison(spark):
    rng = random.Random(8)
    bits = ["a", "The", "don't", "12", "é", "ñandú", "!!", "\n", " ", "  ", "\t", " ", " (", "_",
            "​", "'s", "漢字", "é", "\x00", "\x1f", "\x85", "😀", "<|endoftext|>", "</s>", "▁"]
    texts = [None, "", " ", "   x  y ", "word " * 3000, "x" * 3000, "漢字" * 500]
    texts += ["".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(rng.randrange(15)))
              for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a string").repartition(4)
    aligned = align_tokens(docs).cache()
    got = {r.doc_id: r for r in score_links(aligned, pair_counts(aligned)).collect()}
    expected = [*aligned_plainly(texts)]
    links = Counter((g[0][-1], g[1][-1]) for *_, groups in expected for g in groups)
    highest: Counter = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups) in enumerate(expected):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        counts = [links[a[-1], b[-1]] for a, b in groups]
        best = sum(n == highest[g[1][-1]] for n, g in zip(counts, groups, strict=True))
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) == (
            n_a, n_b, text, len(groups), best, sum(counts)), texts[i]
    assert sum(n == 0 for n, *_ in expected) > 2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one"), (5, "one")], "doc_id long, text string")
    aligned = align_tokens(docs)
    rows = score_links(aligned, pair_counts(aligned)).collect()
    assert sorted(r.count_sum for r in rows) == [3, 3, 4]
    empty = align_tokens(docs.limit(0))
    assert score_links(empty, pair_counts(empty)).count() == 0
