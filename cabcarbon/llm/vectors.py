"""Embedding vectors as whole numbers, and as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down, so that all sums are exact.
SCALE = 256


def whole_numbers(embedding: Column, scale: int = SCALE) -> Column:
    """Each component x as floor(scale * x)."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def usable(embedding: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & F.coalesce(finite, F.lit(False))


def longest(vectors: DataFrame) -> int:
    """Components of the longest vector; 0 for an empty table."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of `width` integers; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.array(column.value_lengths(), np.int64)
    values = np.array(column.flatten(), np.int64)
    if np.all(sizes == width):
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
