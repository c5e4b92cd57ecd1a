"""Whole batches of texts as arrays of word codes.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). Each word becomes a 64-bit
code, so windows of words can be compared, sorted and counted with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes one to one (the splitmix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(256, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts (with the
    end of the last). A null text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """``codes`` of all words in a row; text ``i`` has ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    bounds: np.ndarray

    def each(self) -> Iterator[np.ndarray]:
        for a, b in zip(self.bounds[:-1], self.bounds[1:], strict=True):
            yield self.codes[a:b]


def word_codes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> Words:
    """Codes of the words in ``data``; ``lower`` ignores the case of A-Z."""
    if len(data) == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = starts[:-1][starts[:-1] < len(data)]
    first[text_starts] = inside[text_starts]
    letters = np.flatnonzero(inside)
    begins = np.flatnonzero(first[letters])
    if len(begins) == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    lengths = np.diff(np.append(begins, len(letters)))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    weights = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    values = data[letters]
    terms = _BYTE_CODE[_LOWER[values] if lower else values] * weights[place]
    codes = mix(np.add.reduceat(terms, begins))
    return Words(codes, np.searchsorted(letters[begins], starts))


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` words of one text, in order."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    salt = mix(np.arange(100, 100 + width, dtype=np.uint64)) | np.uint64(1)
    total = codes[:n] * salt[0]
    for k in range(1, width):
        total = total + codes[k:k + n] * salt[k]
    return mix(total)
