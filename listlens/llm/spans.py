"""Words and word shingles of whole Arrow text columns, as NumPy arrays.

A text column is one run of UTF-8 bytes, so words are found and hashed for many
texts at once: a word's 64-bit hash is the difference of two prefix sums of a
polynomial over its bytes. All separators are ASCII characters, so a byte of a longer
character is never mistaken for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000
SHINGLE = 5

_WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = np.uint64(0xD1342543DE82EF95)


def byte_set(members: list[int]) -> np.ndarray:
    """A 256-entry table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[members] = True
    return table


#: Separators of words that are runs of anything but white space.
SPACES = byte_set(_WHITE_SPACE)
#: Separators of words made of digits, letters and every character beyond ASCII.
NON_LETTERS = byte_set([b for b in range(128) if not chr(b).isalnum()])


_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, np.uint64(base))
    out[0] = 1
    return np.cumprod(out)


def _powers_up_to(base: np.uint64, size: int) -> np.ndarray:
    return _powers(int(base), 1 << max(20, int(size).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of a block of texts.

    data: the block's bytes; at: start of each text in data, with the end last;
    starts, ends: byte span of each word; first: index of each text's first word, with
    the number of words last; hashes: of the words; sums: prefix sums for span_hashes.
    """

    data: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: (from row, to row, bytes, offsets).

    A null is an empty text. A text longer than block_bytes is a block of its own.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, from the prefix sums of its block."""
    return mix((sums[ends] - sums[starts]) * _powers_up_to(_BASE_INVERSE, len(sums))[starts])


def find_words(data: np.ndarray, at: np.ndarray, separators: np.ndarray = SPACES, fold_case: bool = True) -> Words:
    """The words of texts laid end to end in data; at holds where each starts.

    fold_case: hash A-Z as a-z.
    """
    inside = ~separators[data]
    starts, ends = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    starts[:-1] = inside
    starts[1:-1] &= ~inside[:-1]
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    cuts = at[(at > 0) & (at < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _CODES)[data] * _powers_up_to(_BASE, len(data))[: len(data)], out=sums[1:])
    return Words(data, at, starts, ends, np.searchsorted(starts, at), span_hashes(sums, starts, ends), sums)


def word_hash(word: str) -> int:
    """The hash that find_words gives to this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(find_words(data, np.array([0, len(data)]), byte_set([])).hashes[0])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of size neighbouring values, also across texts."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        total *= _STEP
        total += hashes[i : len(hashes) - size + 1 + i]
    return mix(total)


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingle hashes of one text's words.

    A text of fewer than size words has its whole sequence as its one shingle, and a
    text without words has none.
    """
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def shingle_sets(words: Words, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """shingles() of each text of a block."""
    windows = window_hashes(words.hashes, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(windows[a : b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield shingles(words.hashes[a:b], size)
