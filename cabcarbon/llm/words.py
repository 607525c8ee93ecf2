"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Tasks get texts in Arrow batches. Splitting and hashing them byte by byte in
numpy keeps the cost per word far below that of Python strings. White space is
ASCII only (space and U+0009 to U+000D), so bytes and characters agree on where
words end.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked through in groups of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 20
COPIED_ROWS = 1000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SAME = np.arange(256, dtype=np.uint8)
_FOLDED = _SAME.copy()
_FOLDED[65:91] += 32

_random = np.random.default_rng(20_240_229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits are usable as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BASE, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_POWERS = _powers(1 << 12)


@dataclass
class Texts:
    """The bytes of some texts, one after the other; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


@dataclass
class Words:
    """Words of some texts in order: byte range, text and 64-bit hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def firsts(self) -> np.ndarray:
        """Index of the first word of each text."""
        return np.cumsum(self.counts) - self.counts


#: The C library's function that returns freed memory to the system, where it has one.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a column of texts into groups of about `limit` bytes; nulls are empty texts.

    A longer text makes a group of its own: texts are never cut. After the last
    group the memory that was needed is given back, since Python workers live
    on between tasks and share their machine with others.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    # Only a part of a large batch is copied at a time.
    for begin in range(0, len(column), COPIED_ROWS):
        part = pc.fill_null(column.slice(begin, COPIED_ROWS).cast(pa.large_string()), "")
        yield from _slices(part, begin, limit)
    if _trim:
        _trim(0)


def _slices(column: pa.Array, begin: int, limit: int) -> Iterator[Texts]:
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(begin + first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return _FOLDED[data]


def split_words(texts: Texts, fold_case: bool = False) -> Words:
    """Find and hash the words of each text."""
    return split_runs(texts, ~_SPACE[texts.data], fold_case)


def split_runs(texts: Texts, inside: np.ndarray, fold_case: bool = False, cuts: np.ndarray | None = None) -> Words:
    """Find and hash the longest runs of bytes marked `inside`; a run ends with its text and before each cut."""
    size = len(inside)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if cuts is not None:
        begins |= inside & cuts
    edges = texts.offsets[:-1]
    edges = edges[edges < size]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, texts.offsets))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(none, none, owner, np.zeros(0, np.uint64), counts)
    spans = np.diff(starts, append=size)
    place = np.arange(size - starts[0]) - np.repeat(starts - starts[0], spans)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    powers = _POWERS if place.max() < len(_POWERS) else _powers(int(place.max()) + 1)
    data = texts.data[starts[0] :]
    values = np.where(inside[starts[0] :], _BYTE_VALUES[_FOLDED[data] if fold_case else data], np.uint64(0))
    hashes = mixed(np.add.reduceat(values * powers[place], starts - starts[0]) + lengths.astype(np.uint64))
    return Words(starts, starts + lengths, owner, hashes, counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each run of `width` neighbouring words, ignoring where texts end."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total += hashes[place : place + count] * _WORD_FACTORS[place]
    return mixed(total)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of each window of `width` words that lies in one text."""
    hashes = window_hashes(words.hashes, width)
    whole = np.flatnonzero(words.owner[: len(hashes)] == words.owner[len(words.owner) - len(hashes) :])
    return whole, hashes[whole]


def signed(values: np.ndarray) -> np.ndarray:
    """Hashes as the signed longs that Spark stores."""
    return values.view(np.int64)
