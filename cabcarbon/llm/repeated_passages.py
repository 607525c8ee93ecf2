"""Remove passages that an earlier document, or the same one, already has word for word.

A passage is a window of a fixed number of words. Each window is known by its
seed, the few neighbouring words in it with the smallest hash, so that equal
windows have equal seeds and only texts around a shared seed are compared:

1. Neighbouring windows with the same seed make a region. Of equal regions all
   but the earliest are repeated as a whole.
2. Different regions around one seed may still share some windows. Each shard of
   them gets a compressed FM-index, and backward search through it tells how far
   every window occurs elsewhere, and where first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.storage import join_facts, stored
from cabcarbon.llm.words import Texts, mixed, signed, split_words, text_slices, window_hashes

WINDOW = 20
SEED_WORDS = 8
#: Words that one FM-index holds, about.
SHARD_WORDS = 500_000
#: Regions around one seed beyond which their windows are dealt out by their outer words too.
HOT_REGIONS = 2_000

#: place holds the first word of a region and its number of windows: first * 256 + windows.
#: Rows without a seed are regions known to be repeated.
REGION_SCHEMA = "deal long, seed long, region long, doc_id long, place long"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string"
_ODD = np.uint64(0xD1342543DE82EF95)


def regions(texts: Texts) -> tuple[np.ndarray, ...]:
    """Text, first word, number of windows, seed, content hash and first word in `texts` of each region; and all word hashes."""
    words = split_words(texts)
    grams = window_hashes(words.hashes, SEED_WORDS)
    count = max(0, len(words.hashes) - WINDOW + 1)
    seed, at = grams[:count].copy(), np.arange(count)
    for step in range(1, WINDOW - SEED_WORDS + 1):
        better = grams[step : step + count] < seed
        seed[better] = grams[step : step + count][better]
        at[better] = np.flatnonzero(better) + step
    whole = np.flatnonzero(words.owner[:count] == words.owner[len(words.owner) - count :])
    owner, at = words.owner[whole], at[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    first, number = whole[starts], np.diff(starts, append=len(whole))
    # The hash of a region comes from sums over words times powers of an odd number.
    powers = np.multiply.accumulate(np.full(len(words.hashes) + 1, _ODD))
    back = np.multiply.accumulate(np.full(len(words.hashes) + 1, np.uint64(pow(int(_ODD), -1, 2**64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers[:-1])])
    content = mixed((sums[first + number + WINDOW - 1] - sums[first]) * back[first] + number.astype(np.uint64))
    return words.owner[first], first - words.firsts()[words.owner[first]], number, seed[first], content, first, words.hashes


def split_earliest(region: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the earliest place of each region, and rows of later places."""
    order = np.lexsort((place, doc, region))
    region, doc, place = region[order], doc[order], place[order]
    new = np.diff(region, prepend=region[:1]) != 0
    new[:1] = True
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    later = (doc != doc[first]) | (place != place[first])
    return order[new], order[later]


def _rows(deal: np.ndarray, seed: pa.Array, region: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(deal), seed, pa.array(region), pa.array(doc), pa.array(place)]
    return pa.RecordBatch.from_arrays(arrays, names=["deal", "seed", "region", "doc_id", "place"])


def find_regions(documents: DataFrame) -> DataFrame:
    """Repeated regions (seed null), and the earliest of those around a seed that have different ones.

    Each batch settles equal regions among its own documents first, so a passage
    that very many documents share sends one row for each batch.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.array(batch.column("doc_id"), np.int64)
            parts = []
            for texts in text_slices(batch.column("text")):
                owner, start, number, seed, content, *_ = regions(texts)
                parts.append((ids[texts.first + owner], start * 256 + number, signed(seed), signed(content)))
            if parts:
                doc, place, seed, region = (np.concatenate(column) for column in zip(*parts, strict=True))
                first, later = split_earliest(region, doc, place)
                yield _rows(seed[first], pa.array(seed[first]), region[first], doc[first], place[first])
                yield _rows(doc[later], pa.nulls(len(later), pa.int64()), region[later], doc[later], place[later])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            seeded = batch.filter(batch.column("seed").is_valid())
            parts.append([np.array(seeded.column(k), np.int64) for k in range(1, 5)])
            yield batch.filter(batch.column("seed").is_null())
        if parts:
            seed, region, doc, place = (np.concatenate(column) for column in zip(*parts, strict=True))
            first, later = split_earliest(region, doc, place)
            yield _rows(doc[later], pa.nulls(len(later), pa.int64()), region[later], doc[later], place[later])
            _, group, count = np.unique(seed[first], return_inverse=True, return_counts=True)
            first, count = first[count[group] > 1], count[group][count[group] > 1]
            yield _rows(count, pa.array(seed[first]), region[first], doc[first], place[first])

    found = documents.select("doc_id", "text").mapInArrow(within, REGION_SCHEMA)
    return found.repartition("deal").mapInArrow(across, REGION_SCHEMA)


class WaveletMatrix:
    """A sequence of small numbers, stored bit by bit, that counts any number up to any place."""

    def __init__(self, values: np.ndarray, kinds: int) -> None:
        self.levels = []
        for shift in range(max(1, int(kinds - 1).bit_length()) - 1, -1, -1):
            bits = (values >> shift & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            self.levels.append((shift, packed, before, int(len(bits) - bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])
        self.base = self._descend(np.arange(kinds), np.zeros(kinds, np.int64))

    def _descend(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            block, inside = places >> 6, (places & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << inside) - np.uint64(1)))
            places = np.where(values >> shift & 1, zeros + ones, places - ones)
        return places

    def count(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each value occurs before its place."""
        return self._descend(values, places) - self.base[values]


class FmIndex:
    """Finds where a text of numbers has a pattern, reading the pattern backwards.

    The suffixes are sorted by their first 32 numbers, enough for patterns up to that length.
    The text has to end with a number that no pattern has.
    """

    def __init__(self, text: np.ndarray) -> None:
        kinds, rank = np.unique(text, return_inverse=True)
        self.text = rank
        for reach in (1, 2, 4, 8, 16):
            ahead = np.zeros_like(rank)
            ahead[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (len(text) + 2) + ahead, return_inverse=True)[1]
        self.suffixes = np.argsort(rank, kind="stable")
        self.matrix = WaveletMatrix(self.text[self.suffixes - 1], len(kinds))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text))])

    def repeated(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which stretches of the text occur elsewhere too at full length, and where each occurs first.

        A stretch is dropped as soon as what has been read of it occurs once only.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text))
        live = np.arange(len(starts))
        for step in range(length - 1, -1, -1):
            value = self.text[starts[live] + step]
            low, high = (self.smaller[value] + self.matrix.count(value, edge) for edge in (low, high))
            shared = high - low > 1
            live, low, high = live[shared], low[shared], high[shared]
        if not len(live):
            return live, live
        # Matches of equal length have the same or separate ranges of suffixes.
        ranges, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(ranges), np.int64)
        ends[which] = high
        least = np.minimum.reduceat(np.append(self.suffixes, len(self.text)), np.stack([ranges, ends], 1).ravel())[::2]
        return live, least[which]


def search_shard(table: pa.Table) -> pa.Table:
    """The windows of a shard's regions that occur in it earlier."""
    table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    doc, place = (np.array(table[name], np.int64) for name in ("doc_id", "place"))
    lists = table["words"].combine_chunks()
    size = np.array(lists.value_lengths(), np.int64)
    # A zero after each region keeps matches from running on into the next.
    text = np.insert(np.array(lists.flatten(), np.int64), np.cumsum(size), 0)
    number, start = place % 256, place // 256
    begins = np.cumsum(size + 1) - size - 1
    step = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    positions = np.repeat(begins, number) + step
    live, first = FmIndex(text).repeated(positions, WINDOW)
    region = np.searchsorted(begins, first, side="right") - 1
    own = np.repeat(np.arange(len(doc)), number)[live]
    own_start, first_start = start[own] + step[live], start[region] + first - begins[region]
    earlier = (doc[region] < doc[own]) | ((doc[region] == doc[own]) & (first_start < own_start))
    return pa.table({"doc_id": doc[own][earlier], "place": own_start[earlier] * 256 + 1})


def shared_windows(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Windows that regions around one seed share with an earlier one; `candidates` comes from `find_regions`."""
    total = candidates.count()
    shards = 1 + total * (WINDOW + 6) // SHARD_WORDS
    wanted = candidates.groupBy("doc_id").agg(
        F.collect_list("place").alias("places"), F.collect_list(F.col("deal") > HOT_REGIONS).alias("hot")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows = slice(texts.first, texts.first + len(texts))
                ids, places, hot = (batch.column(name)[rows] for name in ("doc_id", "places", "hot"))
                owner, start, number, seed, _, first, hashes = regions(texts)
                size = np.array(places.value_lengths(), np.int64)
                asked = np.repeat(np.arange(len(texts)), size) << 40 | np.array(places.flatten(), np.int64)
                order = np.argsort(asked)
                asked, often = asked[order], np.array(hot.flatten(), bool)[order]
                key = owner.astype(np.int64) << 40 | (start * 256 + number)
                at = np.minimum(np.searchsorted(asked, key), max(len(asked) - 1, 0))
                chosen = np.flatnonzero(asked[at] == key) if len(asked) else np.zeros(0, np.int64)
                often = often[at[chosen]]
                # Windows around very common seeds go one by one, dealt by their first and last word as well.
                repeat = np.where(often, number[chosen], 1)
                step = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
                chosen, often = np.repeat(chosen, repeat), np.repeat(often, repeat)
                begin, windows = first[chosen] + step, np.where(often, 1, number[chosen])
                outer = mixed(seed[chosen] + hashes[begin] * np.uint64(3) + hashes[begin + WINDOW - 1] * np.uint64(5))
                shard = np.where(often, outer, mixed(seed[chosen])) % np.uint64(shards)
                length = windows + WINDOW - 1
                edges = np.concatenate([[0], np.cumsum(length)])
                inside = np.arange(edges[-1]) - np.repeat(edges[:-1] - begin, length)
                # Zero is kept for the end of a region.
                words = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(signed(hashes[inside] | np.uint64(1))))
                place = (start[chosen] + step) * 256 + windows
                arrays = [pa.array(shard.astype(np.int64)), ids.take(pa.array(owner[chosen])), pa.array(place), words]
                yield pa.RecordBatch.from_arrays(arrays, names=["shard", "doc_id", "place", "words"])

    texts = join_facts(documents.select("doc_id", "text"), stored(wanted), "inner")
    found = texts.mapInArrow(extract, "shard long, doc_id long, place long, words array<long>")
    return found.groupBy("shard").applyInArrow(search_shard, "doc_id long, place long")


def merged_runs(repeated: DataFrame) -> DataFrame:
    """For each document the runs of repeated words: first words, and ends (exclusive)."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("places")
            owner = np.repeat(np.arange(batch.num_rows), np.array(lists.value_lengths(), np.int64))
            place = np.array(lists.flatten(), np.int64)
            start, end = place // 256, place // 256 + place % 256 + WINDOW - 1
            order = np.lexsort((start, owner))
            owner, start, end = owner[order], start[order] + (owner[order] << 40), end[order] + (owner[order] << 40)
            reach = np.maximum.accumulate(end)
            new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
            last = np.append(new[1:], len(start)) - 1
            edges = pa.array(np.searchsorted(owner[new], np.arange(batch.num_rows + 1)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(edges, pa.array(x & ((1 << 40) - 1))) for x in (start[new], reach[last])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "starts", "ends"])

    grouped = repeated.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    return grouped.mapInArrow(merge, "doc_id long, starts array<long>, ends array<long>")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """What is left of each document without passages that occur earlier.

    A word goes if a window of 20 words that covers it also starts earlier: in a
    document with a smaller doc_id, or further up in the same one. `kept_sha256`
    is of the words left, joined by one space. Null and empty texts have no
    words. Rows with the same doc_id and text are one document and are not
    taken for copies of each other.
    """
    documents = documents.select("doc_id", "text")
    found = stored(find_regions(documents))
    shared = shared_windows(documents, found.where("seed is not null"))
    repeated = found.where("seed is null").select("doc_id", "place").unionAll(shared)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, sums = [], [], []
            columns = (batch.column(name) for name in ("text", "starts", "ends"))
            for text, starts, ends in zip(*columns, strict=True):
                # Bytes are split at ASCII white space only.
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                for start, end in zip((starts.as_py() or [])[::-1], (ends.as_py() or [])[::-1], strict=True):
                    del words[start:end]
                removed.append(counts[-1] - len(words))
                sums.append(hashlib.sha256(b" ".join(words)).hexdigest())
            arrays = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(sums, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return join_facts(documents, stored(merged_runs(repeated))).mapInArrow(cut, RESULT_SCHEMA)
