"""Quality rules: repeated passages within a text, found by a suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.minhash import text_blocks
from stockflow.llm.wordcodes import IS_SPACE, text_bytes, windows, word_codes

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_SPACES = " \t\n\v\f\r"

FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "covered_words", "longest_repeat"]


def repeat_lengths(codes: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also occur elsewhere in
    the text.

    Suffixes are sorted by prefix doubling. The longest common prefix of two
    neighbours in the suffix array is put together from the ranks of each
    step, longest first. A suffix shares most with one of its neighbours.
    """
    n = len(codes)
    _, rank = np.unique(codes, return_inverse=True)
    levels = []
    width = 1
    while rank.max(initial=-1) + 1 < n:
        levels.append((width, np.append(rank, -1)))
        after = np.full(n, -1)
        after[:n - width] = rank[width:]
        _, rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)
        width *= 2
    order = np.argsort(rank)
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for width, ranks in reversed(levels):
        # Equal ranks mean equal runs of this width, unless the text ends before.
        same = (ranks[a] == ranks[b]) & (np.maximum(a, b) + width <= n)
        common += width * same
        a = np.where(same, a + width, a)
        b = np.where(same, b + width, b)
    lengths = np.zeros(n, np.int64)
    lengths[order[:-1]] = common
    lengths[order[1:]] = np.maximum(lengths[order[1:]], common)
    return lengths


def covered(lengths: np.ndarray, least: int) -> int:
    """Words inside the union of all repeats of at least ``least`` words."""
    at = np.flatnonzero(lengths >= least)
    if not len(at):
        return 0
    ends = np.maximum.accumulate(at + lengths[at])
    return int((ends - np.maximum(at, np.append(0, ends[:-1]))).clip(0).sum())


def _repeat_words(codes: np.ndarray, width: int = 3) -> int:
    runs = windows(codes, width)
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    return covered(np.where(counts[which] > 1, width, 0), width) if len(runs) else 0


def _measures(least: int):
    def measure(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in FIELDS]
        for block in text_blocks(texts):
            data, starts = text_bytes(block)
            inside = ~IS_SPACE[data] & ((data & 0xC0) != 0x80)
            chars = np.diff(np.append(0, np.cumsum(inside))[starts])
            symbols = np.diff(np.append(0, np.cumsum(_IS_SYMBOL[data]))[starts])
            words = word_codes(data, starts)
            for text, codes, n_chars, n_symbols in zip(block.to_pylist(), words.each(), chars,
                                                       symbols, strict=True):
                lines = [x for x in (text or "").split("\n") if x.strip(_SPACES)]
                lengths = repeat_lengths(codes)
                for column, value in zip(columns, (
                        len(codes), n_chars, n_symbols, len(lines) - len(set(lines)),
                        _repeat_words(codes), covered(lengths, least),
                        lengths.max(initial=0)), strict=True):
                    column.append(value)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], FIELDS)
    return measure


def repetition_rules(docs: DataFrame, text_col: str = "text", least_words: int = 50,
                     repeat_words: int = 8, most_covered: float = 0.3,
                     longest: int = 100) -> DataFrame:
    """Add a struct column ``quality`` with the measures and the verdict.

    ``kept`` is false for texts of fewer than ``least_words`` words, texts of
    which more than half the words lie in repeated runs of three, texts of
    which repeats of at least ``repeat_words`` words cover more than
    ``most_covered``, and texts that repeat more than ``longest`` words in one
    piece. Repeats may overlap; every occurrence counts, the first too.

    Words are runs of characters other than ASCII white space, compared
    exactly. A null text counts as empty and isn't kept. Rows are judged one
    by one, so repeated rows and ids, and all other columns, stay as they are;
    a column named ``quality`` is replaced.
    """
    schema = ", ".join(f"{x} long" for x in FIELDS)
    measured = docs.withColumn(
        "quality", F.arrow_udf(_measures(repeat_words), schema).asNondeterministic()(text_col))
    q = F.col("quality")
    failed = ((q.n_words < least_words) | (100 * q.n_repeat_words > 50 * q.n_words))
    repetitive = (q.covered_words > most_covered * q.n_words) | (q.longest_repeat > longest)
    return measured.withColumn(
        "quality", q.withField("base_failed", failed).withField("kept", ~(failed | repetitive)))
