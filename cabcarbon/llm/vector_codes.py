"""Compress vectors to one byte per part, with codebooks learnt from all of them.

A vector is cut into parts of equal length, and each part is stored as the
number of the nearest entry in the codebook of its position. Searching all
entries for every part is avoided by memory: space is divided into a grid, and
for a cell that a part falls into, the entries are kept that can be nearest to
some point of it. Those are the ones whose least distance from the cell's box is
no more than the smallest of the greatest distances. Only they are compared, so
that codes are the same as from a full search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.vectors import matrix
from cabcarbon.llm.words import mixed

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Side of a grid cell, in the units of the components.
CELL = 16
#: Cells that a task remembers for one position; beyond that it starts anew.
MAX_CELLS = 50_000
#: Vectors whose parts are compared at a time.
ROWS_AT_ONCE = 4096

SUM_SCHEMA = "part int, entry int, place int, total long, n long"


class Codebook:
    """The entries of one position, and the cells of the grid that were met so far."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self._forget()

    def _forget(self) -> None:
        self.cells = np.zeros(0, np.uint64)
        self.possible = np.zeros((0, len(self.entries)), bool)

    def _remember(self, names: np.ndarray, corners: np.ndarray) -> None:
        """Find which entries can be nearest to a point of each new cell."""
        if len(self.cells) + len(names) > MAX_CELLS:
            self._forget()
        low, high = corners[:, None] * CELL, corners[:, None] * CELL + CELL - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        possible = least <= greatest.min(1, keepdims=True)
        cells = np.concatenate([self.cells, names])
        order = np.argsort(cells)
        self.cells, self.possible = cells[order], np.concatenate([self.possible, possible])[order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; the lower number wins ties."""
        corners = parts // CELL
        names = np.zeros(len(parts), np.uint64)
        for place in range(corners.shape[1]):
            names = mixed(names + corners[:, place].astype(np.uint64) + np.uint64(place + 1))
        names, first, cell = np.unique(names, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.cells, names), max(len(self.cells) - 1, 0))
        new = self.cells[place] != names if len(self.cells) else np.ones(len(names), bool)
        if new.any():
            if len(self.cells) + new.sum() > MAX_CELLS:
                new[:] = True
            self._remember(names[new], corners[first[new]])
        possible = self.possible[np.searchsorted(self.cells, names)][cell]
        # Only the entries that the cell leaves are compared, in the order of their numbers.
        row, entry = np.nonzero(possible)
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        starts = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], least


def _coded(batch: pa.RecordBatch, books: list[Codebook]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch: first row, the vectors cut into parts, and entry and distance for each part."""
    length = books[0].entries.shape[1]
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        rows = matrix(batch.column("vector").slice(start, ROWS_AT_ONCE), len(books) * length)
        cut = rows.reshape(len(rows), len(books), length)
        found = [book.nearest(cut[:, part]) for part, book in enumerate(books)]
        yield start, cut, np.stack([x[0] for x in found], 1), np.stack([x[1] for x in found], 1)


def _sums(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """For each entry the number of parts nearest to it and their sum; every task adds up its own first."""
    parts, entries, length = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        total, number = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, cut, codes, _ in _coded(batch, books):
                for part in range(parts):
                    np.add.at(total[part], codes[:, part], cut[:, part])
                    number[part] += np.bincount(codes[:, part], minlength=entries)
        part, entry, place = np.nonzero(np.broadcast_to(number[:, :, None] > 0, total.shape))
        columns = [*(x.astype(np.int32) for x in (part, entry, place)), total[part, entry, place], number[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["part", "entry", "place", "total", "n"])

    return vectors.select("vector").mapInArrow(add, SUM_SCHEMA)


def learn_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as integers by part, entry and place, from all rows of vec_id and vector.

    They start as the parts of the vectors with the smallest vec_id. In each
    round every part goes to its nearest entry, and an entry becomes the mean of
    its parts, rounded down; one without parts stays. Vectors are followed by
    zeros up to the next multiple of `parts` after `width` components. An empty
    table has codebooks without entries.
    """
    length = -(-max(width, 1) // parts)
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"]
    codebooks = matrix(first, parts * length).reshape(len(first), parts, length).swapaxes(0, 1).copy()
    for _ in range(rounds if len(first) else 0):
        # One row for each number of the codebooks, however many vectors there are.
        sums = _sums(vectors, codebooks).groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        part, entry, place, total, number = (np.array(x, np.int64) for x in sums.toArrow().columns)
        codebooks[part, entry, place] = total // number
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Each row's vec_id and label with its codes (one entry number per part) and squared error.

    `vectors` has vec_id, label and vector. Repeated rows come back as often as they went in.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        for batch in batches:
            for start, _, codes, distances in _coded(batch, books):
                edges = np.arange(0, codes.size + 1, len(books), dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(codes.astype(np.int32).ravel()))
                kept = [batch.column(name).slice(start, len(codes)) for name in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*kept, lists, pa.array(distances.sum(1))], names=["vec_id", "label", "codes", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, f"vec_id long, label {label}, codes array<int>, error long")
