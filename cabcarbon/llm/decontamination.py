"""Find passages of benchmark items in documents, also when a few characters differ.

A copied part with few edits still shares many character q-grams with the text
it was taken from, and they all lie near one diagonal. Counting shared q-grams
rules out nearly all text; in what remains, an alignment within a band finds the
part, wherever in the item it starts and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.words import Texts, text_slices

Q = 8
#: A part of an item counts as copied from this many characters of normalised text; a shorter item counts as a whole.
LEAST_PART = 64
#: Items are indexed in passages of this many characters, at every half passage. A part of two least parts or more
#: holds a shorter one with no more edits for its length, and each of those lies in one passage.
PASSAGE = 4 * LEAST_PART
#: Items with less normalised text than this prove little: they are searched for exact copies of the whole, and marked.
LEAST_CHARS = 48
#: One edit is allowed for so many characters of a part.
CHARS_PER_EDIT = 16
#: Benchmark text that one pass over the documents searches for; more text takes more passes.
PASS_BYTES = 2 << 20

LEAKS_SCHEMA = "doc_id long, item_id long, start long, end long, n_passages int, edits int, short_item boolean"

#: Lower case, with one space for any run of ASCII marks and white space.
_NORMAL = np.array([byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8)
_NORMAL[65:91] += 32
_FILTER_BITS = 20
#: A run of bytes is known by the sum of byte i times the i-th power of this odd number, in 64 bits.
_BASE = 0x9E3779B97F4A7C15


def edit_budget(length: int) -> int:
    return length // CHARS_PER_EDIT


def shared_needed(length: int) -> int:
    """A part within its edit budget shares at least so many q-grams: each edit spoils at most Q."""
    return length + 1 - Q * (edit_budget(length) + 1)


def normalised(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Normalised bytes, each text ending with a zero byte, and where each byte was."""
    data = _NORMAL[texts.data]
    # Accented Latin capitals: 0xC3, then 0x80 to 0x9E.
    data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    space = data == 32
    kept = np.ones(len(data), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    place = np.flatnonzero(kept)
    ends = np.searchsorted(place, texts.offsets[1:])
    return np.insert(data[place], ends, 0), np.insert(place, ends, texts.offsets[1:])


def qgrams(data: np.ndarray) -> np.ndarray:
    """Each run of Q bytes as one number."""
    data = np.ascontiguousarray(data)
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(data) - Q + 1,), "<u8", data, strides=(1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class ShortItems:
    """Whole items that are too short for passages, found by their hash wherever words begin and end."""

    def __init__(self, items: list[tuple[int, np.ndarray]]) -> None:
        self.by_length: dict[int, dict[int, list[tuple[int, bytes]]]] = {}
        for item, text in items:
            key = int((text * _powers(_BASE, len(text))).sum())
            self.by_length.setdefault(len(text), {}).setdefault(key, []).append((item, text.tobytes()))

    def search(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield item, text, start and end of each copy in the normalised bytes of some texts."""
        if not self.by_length:
            return
        edge = (data == 32) | (data == 0)
        begins = np.flatnonzero(~edge & np.append(True, edge[:-1]))
        upto = np.append(np.uint64(0), np.cumsum(data * _powers(_BASE, len(data))))
        back = _powers(pow(_BASE, -1, 1 << 64), len(data))[begins]
        ends = np.flatnonzero(data == 0)
        for length, items in self.by_length.items():
            fits = begins + length < len(data)
            fits[fits] = edge[begins[fits] + length]
            start = begins[fits]
            found = (upto[start + length] - upto[start]) * back[fits]
            for place in np.flatnonzero(np.isin(found, np.array(list(items), np.uint64))):
                first = int(start[place])
                for item, text in items[int(found[place])]:
                    if data[first : first + length].tobytes() == text:
                        yield item, int(np.searchsorted(ends, first)), first, first + length


@dataclass
class Passages:
    """Passages of benchmark items with an index of their q-grams."""

    item: list[int]
    text: list[np.ndarray]
    grams: np.ndarray
    passage: np.ndarray
    offset: np.ndarray
    known: np.ndarray
    least: int
    short: ShortItems

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Passages:
        names, found, short = [], [], []
        for item, text in items:
            for texts in text_slices(pa.array([text], pa.string())):
                data = normalised(texts)[0][:-1]
                last = len(data) - PASSAGE
                if len(data) >= LEAST_CHARS:
                    for start in sorted({*range(0, max(last, 0) + 1, PASSAGE // 2), max(last, 0)}):
                        names.append(item)
                        found.append(data[start : start + PASSAGE])
                elif whole := data.tobytes().strip():
                    short.append((item, np.frombuffer(whole, np.uint8)))
        grams = [qgrams(text) for text in found]
        passage = np.repeat(np.arange(len(found)), np.array([len(x) for x in grams], np.int64))
        offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for x in grams)])
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[_slot(every)] = True
        least = min((shared_needed(min(len(text), LEAST_PART)) for text in found), default=1)
        return cls(names, found, every[order], passage[order], offset[order], known, least, ShortItems(short))

    def search(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield passage, text, start, end and edits of each match in the normalised bytes of some texts."""
        grams = qgrams(data)
        if not len(grams):
            return
        hits = self.known[_slot(grams)]
        # Every match holds a stretch of at most this length with enough q-grams of any passage.
        stretch = 2 * LEAST_PART + edit_budget(2 * LEAST_PART)
        total = np.concatenate([[0], np.cumsum(hits)])
        upto = np.minimum(np.arange(len(grams)) + stretch, len(grams))
        dense = np.flatnonzero(total[upto] - total[:-1] >= self.least)
        if not len(dense):
            return
        marks = np.zeros(len(grams) + 1, np.int64)
        np.add.at(marks, dense, 1)
        np.add.at(marks, upto[dense], -1)
        at = np.flatnonzero(hits & (np.cumsum(marks[:-1]) > 0))
        yield from self._aligned(data, at, grams[at])

    def _aligned(self, data: np.ndarray, at: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        low, high = (np.searchsorted(self.grams, grams, side) for side in ("left", "right"))
        count = high - low
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
        diagonal = np.repeat(at, count) - self.offset[entry] + PASSAGE
        # Each text is searched by itself, up to the zero byte that ends it.
        ends = np.flatnonzero(data == 0)
        pair = self.passage[entry] * len(ends) + np.repeat(np.searchsorted(ends, at), count)
        # Bands overlap by half, so that the diagonals of one match lie together in one of them.
        width = edit_budget(2 * LEAST_PART - 1) + 1
        bands = len(data) // width + PASSAGE
        key = pair * bands + diagonal // width
        key, number = np.unique(np.concatenate([key, key + 1]), return_counts=True)
        needed = np.array([shared_needed(min(len(text), LEAST_PART)) for text in self.text])
        key = key[number >= needed[key // bands // len(ends)]]
        for pair, band in zip((key // bands).tolist(), (key % bands).tolist(), strict=True):
            passage, owner = divmod(pair, len(ends))
            text, begin = self.text[passage], int(ends[owner - 1]) + 1 if owner else 0
            first = (band - 2) * width - PASSAGE - begin
            for start, end, edits in align(text, data[begin : ends[owner]], first, 4 * width, min(len(text), LEAST_PART)):
                yield passage, owner, begin + start, begin + end, edits


def align(text: np.ndarray, data: np.ndarray, first: int, width: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Yield start, end and edits of the parts of a text that `data` holds on a band of diagonals.

    A part has `least` characters or more and is within its edit budget. The
    longest comes first, then those before and after it. Row t of the arrays
    stands for the diagonal `first` + t, column i for character i of the text.
    """
    size = len(text)
    if size < least:
        return
    region = np.zeros(size + width - 1, np.uint8)
    low, high = max(0, first), min(len(data), first + len(region))
    region[max(low - first, 0) : max(low, high) - first] = data[low : max(low, high)]
    place, diagonal = np.arange(size), np.arange(width)[:, None]
    same = np.lib.stride_tricks.sliding_window_view(region, size) == text
    # The last character up to here that differs, plus one: there the longest part without edits begins.
    differs = np.maximum.accumulate(np.where(same, 0, place + 1), 1)
    # Where the longest part that ends here begins: its first character and, below that, its diagonal.
    begin = differs * width + diagonal
    best, match = 0, None
    for edits in range(edit_budget(size) + 1):
        if size - 2 * edits <= best:
            break
        length = place + 1 - begin // width
        # An edit at either end must gain more characters than it costs.
        worth = np.where(length >= max(least, edits * CHARS_PER_EDIT), length - 2 * edits, 0)
        top = int(worth.argmax())
        if worth.flat[top] > best:
            best, (row, last) = int(worth.flat[top]), divmod(top, size)
            match = *divmod(int(begin[row, last]), width), row, last + 1, edits
        # One more edit: another character, one left out, or one put in. Equal characters after it carry on.
        before = np.concatenate([diagonal, begin], 1)
        longer = before.copy()
        longer[:, 1:] = before[:, :-1]
        longer[:-1, 1:] = np.minimum(longer[:-1, 1:], before[1:, :-1])
        longer[1:, 1:] = np.minimum(longer[1:, 1:], before[:-1, 1:])
        begin = np.take_along_axis(longer, differs, 1)
    if match:
        start, entry, row, stop, edits = match
        yield from align(text[:start], data, first, width, least)
        yield max(first + entry + start, 0), min(first + row + stop, len(data)), edits
        yield from align(text[stop:], data, first + stop, width, least)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage.

    Any part of an item of LEAST_PART normalised characters or more is found, if
    it has at most one edit for CHARS_PER_EDIT characters. `start` and `end`
    (exclusive) bound the matched text in characters, and `n_passages` and
    `edits` count what matched in it. Documents without a leak have no row. Null
    texts match nothing. An item of under 48 normalised characters is found where
    a text holds all of it, unchanged, between word borders; `short_item` marks
    such rows, since common phrases match by chance. Repeated documents give repeated rows, and repeated items give
    one. Any number of items is searched, PASS_BYTES at a time.
    """
    documents = documents.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // PASS_BYTES
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.unionAll, (_search(documents, items.where(share == place)) for place in range(passes)))


def _search(documents: DataFrame, items: DataFrame) -> DataFrame:
    passages = Passages.of([(row.item_id, row.text) for row in items.collect()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            found = []
            for texts in text_slices(batch.column("text")):
                found += _leaks(texts, ids, passages)
            if found:
                columns = zip(*found, strict=True)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
                names = ["doc_id", "item_id", "start", "end", "n_passages", "edits", "short_item"]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=names)

    return documents.mapInArrow(search, LEAKS_SCHEMA)


def _leaks(texts: Texts, ids: pa.Array, passages: Passages) -> list[tuple]:
    data, place = normalised(texts)
    leaks: dict[tuple[int, int, bool], list[int]] = {}
    # Neighbouring bands can hold the same match.
    found = [(passages.item[passage], *match, False) for passage, *match in sorted(set(passages.search(data)))]
    found += [(*match, 0, True) for match in passages.short.search(data)]
    for item, owner, start, end, edits, short in found:
        first, last = int(place[start]), int(place[end - 1]) + 1
        known = leaks.setdefault((owner, item, short), [first, last, 0, 0])
        known[:] = min(known[0], first), max(known[1], last), known[2] + 1, known[3] + edits
    rows = []
    for (owner, item, short), (first, last, count, edits) in leaks.items():
        begin, stop = texts.offsets[owner], texts.offsets[owner + 1]
        characters = np.cumsum((texts.data[begin:stop] & 0xC0) != 0x80)
        first, last = max(first, begin) - begin, min(last, stop) - begin
        start = int(characters[first - 1]) if first else 0
        rows.append((ids[texts.first + owner].as_py(), item, start, int(characters[last - 1]), count, edits, short))
    return rows
