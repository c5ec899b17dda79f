"""Splitting whole Arrow columns of text into words, without an object per word.

All separators are ASCII, so UTF-8 text can be cut byte by byte. A text of any
length is handled in slices of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LETTER, BREAK, PIECE_END = 0, 1, 2
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


class Separators(NamedTuple):
    """The kind of every byte, and a pattern of the places where a long text may be cut."""

    kinds: np.ndarray
    cut: re.Pattern


class Words(NamedTuple):
    """The words of some texts in order: code in ``distinct``, row of the text, and position.

    Positions of neighbours in one piece differ by 1, all others by 2 or more.
    """

    code: np.ndarray
    distinct: pa.Array
    row: np.ndarray
    position: np.ndarray


def separators(breaks: bytes, piece_ends: bytes = b"") -> Separators:
    """``breaks`` end a word, ``piece_ends`` also a piece; all other bytes belong to words."""
    kinds = np.full(256, LETTER, dtype=np.uint8)
    kinds[list(breaks)] = BREAK
    kinds[list(piece_ends)] = PIECE_END
    return Separators(kinds, re.compile(b"[" + re.escape(piece_ends or breaks) + b"]"))


def _slices(texts: pa.Array, cut: re.Pattern, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row offsets of slices of about ``limit`` bytes, or one longer piece."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        until = max(row, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        if until > row:
            yield row, data[ends[row]:ends[until]], ends[row:until + 1] - ends[row]
            row = until
            continue
        start, end = int(ends[row]), int(ends[row + 1])
        while start < end:
            found = cut.search(data, start + limit, end) if end - start > limit else None
            stop = found.end() if found else end
            yield row, data[start:stop], np.array([0, stop - start])
            start = stop
        row += 1


def split_words(texts: pa.Array, by: Separators, limit: int = 1_000_000) -> Iterator[Words]:
    """The words of every text with A-Z in lower case, slice by slice; NULL has none."""
    for first, data, ends in _slices(texts, by.cut, limit):
        kinds = by.kinds[data]
        letter = kinds == LETTER
        opens, closes = letter.copy(), letter.copy()
        opens[1:] &= ~letter[:-1]
        closes[:-1] &= ~letter[1:]
        # A word ends with its text, whatever the next one starts with.
        heads = ends[:-1][ends[:-1] < ends[1:]]
        opens[heads] = letter[heads]
        tails = heads[1:] - 1
        closes[tails] = letter[tails]
        start = np.flatnonzero(opens)
        size = np.flatnonzero(closes) + 1 - start
        offsets = np.zeros(len(start) + 1, dtype=np.int32)
        np.cumsum(size, out=offsets[1:])
        words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[letter]])])
        coded = words.dictionary_encode()
        row = np.repeat(np.arange(len(ends) - 1), np.diff(np.searchsorted(start, ends)))
        pieces = np.searchsorted(np.flatnonzero(kinds == PIECE_END), start)
        yield Words(coded.indices.to_numpy(), coded.dictionary, row + first, np.arange(len(start)) + pieces + 2 * row)
