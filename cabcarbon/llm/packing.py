"""Pack tokenised documents into sequences of a fixed length with little room left over.

How many documents have each length is a table of at most `capacity` rows, so
the packing is planned on that table by the linear grouping scheme, whatever the
number of documents. Every document then looks up its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabcarbon.llm.storage import stored
from cabcarbon.llm.words import Texts, split_runs, text_slices

CAPACITY = 2048
#: Pieces longer than this part of a sequence are grouped; shorter ones fill gaps.
LARGE_SHARE = 1 / 6
#: Numbers of groups that are tried; the plan with the fewest sequences is taken.
GROUP_COUNTS = (12, 24, 48)
#: Pieces that are numbered together.
BUCKET_ROWS = 100_000
MAX_KNOWN_UNITS = 500_000
#: Strings that the tokenizer reads as one token wherever they stand.
SPECIAL = (b"<|startoftext|>", b"<|endoftext|>")

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

_SPACE = np.array([byte == 32 or 9 <= byte <= 13 for byte in range(256)])
_LETTER = np.array([65 <= byte <= 90 or 97 <= byte <= 122 for byte in range(256)])


class Encoder:
    """Token ids of many texts, encoding each distinct piece of text once.

    The tokenizer drops white space and never joins an ASCII letter with an
    ASCII mark after it, so texts may be cut at both without changing their ids.
    """

    def __init__(self, description: str) -> None:
        self.tokenizer = Tokenizer.from_str(description)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, units: list[str]) -> None:
        counts, parts = [], [self.ids]
        # The tokenizer's results are far larger than the ids in them, so it gets a few units at a time.
        for start in range(0, len(units), 5000):
            found = [one.ids for one in self.tokenizer.encode_batch_fast(units[start : start + 5000], add_special_tokens=False)]
            counts += map(len, found)
            parts.append(np.fromiter((x for ids in found for x in ids), np.uint32))
        count = np.array(counts, np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate(parts)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.first, self.count = np.insert(self.first, place, first), np.insert(self.count, place, count)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        if any(special in texts.data.tobytes() for special in SPECIAL):
            edges = texts.offsets
            whole = [texts.data[a:b].tobytes().decode() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            found = [one.ids for one in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
            return np.array([x for ids in found for x in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        units = split_units(texts)
        hashes, example = np.unique(units.hashes, return_index=True)
        if len(self.hashes) + len(hashes) > MAX_KNOWN_UNITS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        if new.any():
            data = texts.data.tobytes()
            starts, ends = units.starts[example[new]].tolist(), units.ends[example[new]].tolist()
            self.learn(hashes[new], [data[a:b].decode() for a, b in zip(starts, ends, strict=True)])
        place = np.searchsorted(self.hashes, units.hashes)
        count, first = self.count[place], self.first[place]
        before = np.cumsum(count) - count
        ids = self.ids[np.arange(count.sum()) - np.repeat(before - first, count)]
        return ids, np.bincount(units.owner, weights=count, minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def encoder(description: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that each learns from those before it.

    Spark runs a task per core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(description)


def split_units(texts: Texts):
    """Cut texts at white space, and after each ASCII letter that an ASCII mark or digit follows."""
    data = texts.data
    cut = np.zeros(len(data), bool)
    cut[1:] = _LETTER[data[:-1]] & ~_LETTER[data[1:]] & (data[1:] < 128)
    return split_runs(texts, ~_SPACE[data], fold_case=True, cuts=cut)


def tokenise(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document: its ids and `end_id`, cut only where they exceed `capacity`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_json)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, counts = known.encode(texts)
                rows = []
                edge = 0
                for row, count in enumerate(counts.tolist()):
                    own = np.append(ids[edge : edge + count], np.uint32(end_id)).astype("<u4")
                    edge += count
                    for start in range(0, len(own), capacity):
                        part = own[start : start + capacity]
                        rows.append((row, start // capacity, start, len(part), zlib.crc32(part.tobytes())))
                row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows, strict=True))
                names = batch.column("doc_id").take(pa.array(row + texts.first))
                arrays = [names, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(encode, PIECES_SCHEMA)


class Plan:
    """Sequences in the making: runs of neighbouring sequences that are filled alike.

    An entry puts `copies` pieces of one length into each of `count` sequences
    from `sequence` on, at `offset`, taking the pieces of that length in turn.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = dict(counts)
        self.taken: dict[int, int] = defaultdict(int)
        self.capacity = capacity
        self.sequences = 0
        self.entries: list[tuple[int, int, int, int, int, int]] = []
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def open(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def put(self, length: int, sequence: int, count: int, offset: int, copies: int = 1) -> None:
        self.entries.append((length, self.taken[length], sequence, count, offset, copies))
        self.taken[length] += count * copies
        self.left[length] -= count * copies

    def fill(self, lengths: list[int]) -> None:
        """Best fit: each length, longest first, goes into the smallest gaps that hold it."""
        for length in lengths:
            while self.left[length]:
                gap = min((gap for gap in self.gaps if gap >= length), default=None)
                if gap is None:
                    copies = self.capacity // length
                    count = max(1, self.left[length] // copies)
                    self.gaps[self.capacity].append(self.open(count))
                    continue
                sequence, count = self.gaps[gap].pop()
                if not self.gaps[gap]:
                    del self.gaps[gap]
                copies = min(gap // length, self.left[length]) if count <= self.left[length] else 1
                used = min(count, self.left[length] // copies)
                if used < count:
                    self.gaps[gap].append((sequence + used, count - used))
                self.put(length, sequence, used, self.capacity - gap, copies)
                if gap > copies * length:
                    self.gaps[gap - copies * length].append((sequence, used))


def best_mix(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill a sequence best, the largest size left among them."""
    first = next(place for place, count in enumerate(left) if count)
    room = capacity - sizes[first]
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for place, size in enumerate(sizes):
        steps.append(reach)
        for _ in range(min(left[place] - (place == first), room // size)):
            reach |= (reach << size) & mask
    total = reach.bit_length() - 1
    mix = [0] * len(sizes)
    mix[first] = 1
    for place in range(len(sizes) - 1, -1, -1):
        while not steps[place] >> total & 1:
            total -= sizes[place]
            mix[place] += 1
    return mix


def make_plan(counts: dict[int, int], capacity: int, groups: int) -> Plan:
    """Linear grouping: equal groups of large pieces, rounded up to their longest, are mixed first.

    The pieces themselves then take the places of the rounded ones, and small
    pieces fill the gaps.
    """
    plan = Plan(counts, capacity)
    if plan.left.get(capacity):
        sequence, count = plan.open(plan.left[capacity])
        plan.put(capacity, sequence, count, 0)
    lengths = sorted((length for length, count in plan.left.items() if count), reverse=True)
    large = [length for length in lengths if length > capacity * LARGE_SHARE]
    total = sum(plan.left[length] for length in large)
    members: list[list[int]] = []
    seen = 0
    for length in large:
        if not members or seen * groups >= total * len(members):
            members.append([])
        members[-1].append(length)
        seen += plan.left[length]
    sizes = [group[0] for group in members]
    left = [sum(plan.left[length] for length in group) for group in members]
    while any(left):
        mix = best_mix(sizes, left, capacity)
        repeat = min(count // need for count, need in zip(left, mix, strict=True) if need)
        slots = [place for place, need in enumerate(mix) for _ in range(need)]
        left = [count - need * repeat for count, need in zip(left, mix, strict=True)]
        runs = [(*plan.open(repeat), 0)]
        for place in slots:
            runs = [part for run in runs for part in _substitute(plan, members[place], *run)]
        for sequence, count, offset in runs:
            if offset < capacity:
                plan.gaps[capacity - offset].append((sequence, count))
    plan.fill([length for length in lengths if length <= capacity * LARGE_SHARE])
    return plan


def _substitute(plan: Plan, group: list[int], sequence: int, count: int, offset: int) -> Iterator[tuple[int, int, int]]:
    """Give each of some sequences one piece of a group, and say how far they are filled then."""
    while count:
        length = next(length for length in group if plan.left[length])
        used = min(count, plan.left[length])
        plan.put(length, sequence, used, offset)
        yield sequence, used, offset + length
        sequence, count = sequence + used, count - used


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add to each piece the sequence and the offset where it goes.

    Every row with a `length` from 1 to `capacity` gets a place of its own,
    also when it is repeated; sequences have no gaps between pieces. `pieces`
    must be a stored table, since it is read twice.
    """
    rows = pieces.count()
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 + rows // BUCKET_ROWS))
    pieces = pieces.withColumn("bucket", bucket)
    sizes = pieces.groupBy("length", "bucket").count()
    counts = {row.length: row.total for row in sizes.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    plan = min((make_plan(counts, capacity, groups) for groups in GROUP_COUNTS), key=lambda plan: plan.sequences)
    entries = np.array(sorted(plan.entries), np.int64).reshape(-1, 6)

    # Pieces of one length are numbered through: by bucket, then inside each bucket.
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("bucket", "length").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(inside) - 1).join(begins, ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("begin")).drop("bucket", "begin")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = entries[:, 0] << 48 | entries[:, 1]
        for batch in batches:
            length, rank = (np.array(batch.column(name), np.int64) for name in ("length", "rank"))
            entry = entries[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            turn = rank - entry[:, 1]
            sequence = entry[:, 2] + turn // entry[:, 5]
            offset = entry[:, 4] + turn % entry[:, 5] * length
            kept = [batch.column(name) for name in batch.schema.names if name != "rank"]
            names = [name for name in batch.schema.names if name != "rank"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    columns = [field for field in ranked.schema if field.name != "rank"]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_json: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents, cut those longer than a sequence, and pack all pieces.

    `tokenizer_json` is the tokenizer's description, as in its file. A null or
    empty text is the end token alone. Repeated rows are packed as often as they
    occur, and an empty table gives an empty result.
    """
    return pack(stored(tokenise(documents, tokenizer_json, end_id, capacity)), capacity)
