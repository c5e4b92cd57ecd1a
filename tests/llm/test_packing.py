"""Packed sequences put back together."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stockflow.llm.packing import TOKENIZER_FILE, WordEncoder, pack_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def ids(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, "<u4").tolist()


def test_pieces_encode_like_whole_texts():
    rng = random.Random(4)
    bits = ["a", "The", "don't", "12", "é", "ñandú", "!!", "\n", " ", "  ", "\t", " ", " ",
            "​", "'s", "漢字", "é", "\x00", "😀", "<|endoftext|>"]
    texts = ["".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(rng.randrange(12)))
             for _ in range(3000)]
    expected = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    encoder = WordEncoder(PATH)
    got = encoder.encode(pa.array(texts[:1500])).to_pylist()
    got += encoder.encode(pa.array(texts[1500:])).to_pylist()
    assert [*map(ids, got)] == [x.ids + [1] for x in expected]


def test_round_trip(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "x" * 9000, "word " * 5000]
    texts += [" ".join(rng.choice(["one", "Two", "três"]) for _ in range(rng.randrange(300)))
              for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, start int").repartition(5)
    pieces = pack_texts(docs, length=128).collect()
    by_doc: dict = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.tokens and r.start == len(by_doc.setdefault(r.doc_id, []))
        by_doc[r.doc_id] += ids(r.tokens)
    tokenizer = Tokenizer.from_file(PATH)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert [by_doc[i] for i in range(len(texts))] == expected
    assert all(r.doc_tokens == len(expected[r.doc_id]) for r in pieces)
    filled: dict = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + len(r.tokens) // 4
    assert sorted(filled) == list(range(len(filled)))
    assert all(filled[i] == 128 for i in range(len(filled) - 1))
    assert pack_texts(docs.limit(0)).count() == 0


def test_parts_in_order_without_ends_between(spark):
    parts = [(i, f" part{i}" * 50, i, i % 3 == 2) for i in range(60)]
    random.Random(1).shuffle(parts)
    docs = spark.createDataFrame(parts, "doc_id long, text string, place int, ends boolean")
    pieces = pack_texts(docs.repartition(5), length=128, end_col="ends", order=["place"]).collect()
    got = [x for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)) for x in ids(r.tokens)]
    tokenizer = Tokenizer.from_file(PATH)
    expected = [x for _, t, _, end in sorted(parts)
                for x in tokenizer.encode(t, add_special_tokens=False).ids + [1] * end]
    assert got == expected


def test_pipeline_packs_the_mixture_in_its_order(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(i, f"w{i} " * 700, "en", "ab"[i % 2], 0) for i in range(40)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    mixture = corpus_pipeline.mix_by_weight(spark, docs, "").cache()
    pieces = corpus_pipeline.pack_sequences(spark, mixture, "").collect()
    got = [r.doc_id for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)) if r.start == 0]
    assert got == [r.doc_id for r in sorted(mixture.collect(), key=lambda r: (
        r.shard, r.slot, r.place))]
    assert max(len(r.text.split()) for r in mixture.collect()) == 700


def test_parts_lie_in_a_block_as_in_the_source(spark):
    import corpus_pipeline

    rng = random.Random(3)
    sizes = [rng.randrange(1, 4000) for _ in range(60)]
    # Every word is its place in the document.
    docs = spark.createDataFrame([(i, " ".join(map(str, range(n))), "en", "a", 0) for i, n in enumerate(sizes)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    blocks: dict = {}
    for r in corpus_pipeline.mix_by_weight(spark, docs, "").collect():
        words = r.text.split()
        blocks.setdefault((r.shard, r.slot), []).append((r.place, int(words[0]), len(words), r.ends))
    tails = 0
    for parts in blocks.values():
        parts.sort()
        for i, (place, first_word, words, ends) in enumerate(parts):
            assert place == sum(x[2] for x in parts[:i])
            assert first_word == 0 or place == 0                # a document's later part opens its block
            assert ends or place + words == corpus_pipeline.MIXED_WORDS     # an unfinished one fills it
            tails += first_word > 0
    assert tails > 20


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(2)
    prose = [" ".join(f"w{rng.randrange(900)}" for _ in range(120)) for _ in range(12)]
    # The credential is made up for the test.
    texts = [*prose, prose[0], prose[1] + " end", None, "", "short", "again " * 400,
             prose[2][::-1] + " password=Qwe4rty5Uio7 x"]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, prose[3][::-1], None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    good = corpus_pipeline.keep_good_texts(spark, docs, "").cache()
    assert {r.doc_id for r in good.collect()} == {*range(14), 18, None}
    single = corpus_pipeline.drop_near_duplicates(spark, good, "").cache()
    assert {r.doc_id for r in single.collect()} == {*range(12), 18, None}
    hidden = {r.doc_id: r for r in corpus_pipeline.hide_secrets(spark, single, "").collect()}
    assert "password=<SECRET> x" in hidden[18].text and hidden[18].n_chars == len(hidden[18].text)
    assert all(hidden[i].text == prose[i] for i in range(12))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(hidden) and len(packed) > 5
