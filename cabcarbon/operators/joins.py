"""Joining trips to a small dimension keyed by fleet.

Trips are joined to per-fleet rows (factors, counts) on ``cab_color``, a key
with a handful of values, one of which may hold most trips.  A shuffle join
on such a key would send every trip of a fleet to one task, so the dimension
is broadcast, but only after its row count is checked against a bound.  A
dimension over the bound is joined with a salted shuffle instead: each trip
gets a deterministic salt from a hash of its columns, and each dimension row
is repeated once per salt value, which spreads a hot fleet over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension of at most this many rows is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000
# Salt values used when a dimension is too large to broadcast.
SALT_BUCKETS = 512


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``fact`` to ``dimension`` on ``on`` without a skewed shuffle of the fact side."""
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    on = list(on)
    if dimension.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dimension), on, how)
    salt = "__salt"
    salted_fact = fact.withColumn(salt, F.pmod(F.xxhash64(*fact.columns), F.lit(salt_buckets)))
    salted_dim = dimension.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
    return salted_fact.join(salted_dim, on + [salt], how).drop(salt)
