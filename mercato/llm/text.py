"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of characters other than space and the control characters 9 to
13.  These are single bytes in UTF-8, so words are found without decoding, and a
word's 64-bit fingerprint comes from prefix sums over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"  # for Spark's and Python's regular expressions

_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
# A fixed random value for each byte, and the odd bases of the two prefix sums.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(1)).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_POWERS: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Some rows of a text column: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in order; those of row ``i`` are ``rows[i]:rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    prints: np.ndarray
    rows: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = 1 << 19, block_rows: int = 1000) -> Iterator[Texts]:
    """The column in runs of about ``block_bytes`` and at most ``block_rows``; a longer text is a block alone.

    NULL is read as the empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), first + block_rows, len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ..., modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, 1 << 20), base, np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(factors)
    return known[:count]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def range_prints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """A fingerprint of ``values[start:end]`` for each range, wherever it lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 2**64)
    return _mix((sums[ends] - sums[starts]) * _powers(inverse, len(values) + 1)[starts])


def split_words(texts: Texts) -> Words:
    """The words of every row, with their fingerprints."""
    data, offsets = texts.data, texts.offsets
    inside = ~_GAP[data]
    before = np.zeros(len(data) + 1, bool)  # a word's byte lies left of this place, in the same row
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    prints = range_prints(_BYTE_VALUES[data], starts, ends, _BYTE_BASE)
    return Words(starts, ends, prints, np.searchsorted(starts, offsets))


def windows(words: Words, size: int, across: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words, and each run's first word.

    Runs that cross from one row into the next are left out unless ``across`` is set.
    """
    starts = np.arange(max(len(words.prints) - size + 1, 0))
    if not across:
        row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
        starts = starts[row[:len(starts)] == row[size - 1:]]
    return range_prints(words.prints, starts, starts + size), starts


def row_prints(words: Words) -> np.ndarray:
    """One fingerprint of each row's whole word sequence."""
    return range_prints(words.prints, words.rows[:-1], words.rows[1:])
