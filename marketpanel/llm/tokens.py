"""Words of texts, as columns and as arrays of 64-bit word digests.

A word is a run of characters other than space and the five ASCII control
blanks (tab, line feed, vertical tab, form feed, carriage return).
``lower_ascii``, ``words`` and ``word_count`` are column expressions.
``TextBlock`` does the same work inside an Arrow task for operators that need
numbers instead of strings: it splits many texts at once and gives every word
a 64-bit digest, so counting words or comparing passages needs no Python loop
over words. Two different words share a digest with a chance of 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = r"[\x20\x09-\x0D]+"

#: Bytes of text that one ``TextBlock`` holds, unless a single text is longer.
BLOCK_BYTES = 200_000


def lower_ascii(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all others as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one, so that each bit depends on all."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_NO_LETTER = _BLANK.copy()
_NO_LETTER[:128] = [not chr(b).isalnum() for b in range(128)]
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)


#: Bytes whose values are computed at once; a word may run over several such pieces.
_PIECE = 1 << 17
_POWERS = np.cumprod(np.full(_PIECE, _BASE), dtype=np.uint64)


def _digests(data: np.ndarray, blank: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for the word that begins at each of ``starts``: its bytes weighted by powers of a base."""
    sums = np.zeros(len(starts), dtype=np.uint64)
    for begin in range(int(starts[0]), len(data), _PIECE):
        end = min(begin + _PIECE, len(data))
        first, last = np.searchsorted(starts, begin, side="right") - 1, np.searchsorted(starts, end)
        cut = np.maximum(starts[first:last], begin)
        place = np.arange(begin, end) - np.repeat(cut, np.diff(cut, append=end))
        # Blanks count as zero, so a word's sum may run on to the next word.
        values = np.where(blank[begin:end], np.uint64(0), _BYTE_VALUE[_LOWER[data[begin:end]]])
        part = np.add.reduceat(values * _POWERS[place], cut - begin)
        # The first word may have begun in an earlier piece.
        part[:1] *= np.uint64(pow(int(_BASE), begin - int(starts[first]), 1 << 64))
        sums[first:last] += part
    return mix(sums)


class TextBlock:
    """The words of consecutive texts.

    ``digests`` holds one number per word of all texts, letters A to Z taken
    in lower case; the words of text ``i`` are ``bounds[i]:bounds[i + 1]``.
    ``first`` is the row of the batch at which the block begins. With ``plain``,
    ASCII punctuation separates words as blanks do.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, plain: bool = False) -> None:
        self.first = first
        self.rows = len(offsets) - 1
        blank = (_NO_LETTER if plain else _BLANK)[data]
        begins = np.empty(len(data) + 1, dtype=bool)
        begins[0], begins[-1] = True, False
        begins[1:-1] = blank[:-1]
        begins[offsets[:-1]] = True
        begins = begins[:-1] & ~blank
        self.data, self.blank, self.begins = data, blank, begins
        self.starts = np.flatnonzero(begins)
        self.bounds = np.searchsorted(self.starts, offsets)
        if len(self.starts) == 0:
            self.digests = np.zeros(0, dtype=np.uint64)
            return
        self.digests = _digests(data, blank, self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def endings(self) -> np.ndarray:
        """A number for the last three bytes of every word, or for the whole of a shorter word."""
        after = np.ones(len(self.data), dtype=bool)
        after[:-1] = self.blank[1:] | self.begins[1:]
        last = np.flatnonzero(after & ~self.blank)
        total = np.zeros(len(last), dtype=np.uint64)
        for k in range(3):
            at = last - k
            inside = at >= self.starts
            total = total * np.uint64(256) + np.where(inside, _LOWER[self.data[np.maximum(at, 0)]], 0).astype(np.uint64)
        return mix(total)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Digests of the runs of ``width`` words, and the bounds of each text's.

        A text with fewer words, but at least one, has one run of all its words.
        """
        counts = self.counts
        runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        bounds = np.concatenate(([0], np.cumsum(runs)))
        if bounds[-1] == 0:
            return np.zeros(0, dtype=np.uint64), bounds
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], runs)
        left = np.repeat(self.bounds[1:], runs) - at
        padded = np.concatenate((self.digests, np.zeros(width, dtype=np.uint64)))
        total = np.zeros(len(at), dtype=np.uint64)
        for k in range(width):
            total = total * _BASE + np.where(left > k, padded[at + k], np.uint64(0))
        return mix(total), bounds


def byte_blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits a column of texts into blocks of about ``size`` bytes; null counts as empty.

    Each block is its first row, the UTF-8 bytes of its texts, and where each
    text begins among them, with the end of the last one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def text_blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES, plain: bool = False) -> Iterator[TextBlock]:
    """The words of a column of texts, in blocks of about ``size`` bytes."""
    for first, data, offsets in byte_blocks(texts, size):
        yield TextBlock(data, offsets, first, plain)
