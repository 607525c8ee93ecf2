"""Near-duplicate documents by minhash, with table keys made of pairs of shorter keys.

1. A table finds similar documents if its key, several minhashes together, is
   equal. Many tables are needed to miss none, and each needs hashes of its own.
   Here two collections of short keys are made, and each pair of one key from
   either is a table: COLLECTIONS squared tables for twice COLLECTIONS short keys.
2. Documents that share a key belong to one candidate group.
3. Inside a group documents are compared by their full sets, unless other links
   join them already. Of a group that is too large for one task every part is
   compared with one common document first; what does not belong to that one's
   copies then is compared with all parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.components import connected_components
from cabcarbon.llm.near_duplicates import shingle_sets
from cabcarbon.llm.storage import for_join, join_facts, stored
from cabcarbon.llm.words import mixed, signed, text_slices

#: Similarity from which documents are linked, in percent.
PERCENT = 85
#: Short keys on either side. Documents of exactly that similarity share a table with a probability of 0.999.
COLLECTIONS = 8
#: Minhashes in a short key.
HASHES = 3
#: Shingles that are compared in one task, about.
TASK_SHINGLES = 1_000_000

_random = np.random.default_rng(20_250_117)
_FACTORS = _random.integers(1, 2**63, (2, COLLECTIONS, HASHES), dtype=np.uint64) | np.uint64(1)
_TABLES = _random.integers(1, 2**63, COLLECTIONS * COLLECTIONS, dtype=np.uint64)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, low long, high long, keys array<long>"


def table_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A key for each table and each document; the shingles of document i begin at starts[i]."""
    sides = np.zeros((2, COLLECTIONS, len(starts)), np.uint64)
    for side, collection, place in np.ndindex(_FACTORS.shape):
        least = np.minimum.reduceat(shingles * _FACTORS[side, collection, place], starts)
        sides[side, collection] = mixed(sides[side, collection] + least)
    pairs = sides[0][:, None] + mixed(sides[1])[None]
    return mixed(pairs.reshape(len(_TABLES), -1) + _TABLES[:, None]).T


def signatures(documents: DataFrame) -> DataFrame:
    """For each document the size and a 128-bit hash of its shingle set, and its key in each table."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                owner, shingles = shingle_sets(texts)
                counts = np.bincount(owner, minlength=len(texts))
                filled = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[filled]
                sums, keys = np.zeros((2, len(texts)), np.uint64), np.zeros((0, len(_TABLES)), np.uint64)
                if len(filled):
                    for row, salt in enumerate((0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)):
                        sums[row, filled] = np.add.reduceat(mixed(shingles ^ np.uint64(salt)), starts)
                    keys = table_keys(shingles, starts)
                edges = np.concatenate([[0], np.cumsum(counts > 0)]).astype(np.int32) * len(_TABLES)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(signed(keys.ravel())))
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                arrays = [ids, pa.array(counts.astype(np.int64)), *(pa.array(signed(x)) for x in sums), lists]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_shingles", "low", "high", "keys"])

    return documents.select("doc_id", "text").mapInArrow(sign, SIGNATURE_SCHEMA)


def links_within(ids: np.ndarray, edges: np.ndarray, shingles: np.ndarray, part: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all similar documents of one group; those of the same `part` are joined already.

    Document i has the distinct shingles[edges[i]:edges[i + 1]].
    """
    sizes = np.diff(edges)
    order = np.lexsort((ids, sizes))
    ids, part, sizes = ids[order], np.unique(part[order], return_inverse=True)[1], sizes[order]
    places = np.arange(sizes.sum()) + np.repeat(edges[order] - (np.cumsum(sizes) - sizes), sizes)
    _, token = np.unique(shingles[places], return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(token), bool)
    links = []
    for x in range(len(ids) - 1):
        # Documents are in the order of their sizes: those after x up to a size can be similar.
        last = int(np.searchsorted(sizes, 100 * sizes[x] // PERCENT, side="right"))
        if not np.any(part[x + 1 : last] != part[x]):
            continue
        own = token[edges[x] : edges[x + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[token[edges[x + 1] : edges[last]]], edges[x + 1 : last] - edges[x + 1], dtype=np.int64)
        marked[own] = False
        similar = 100 * common >= PERCENT * (sizes[x] + sizes[x + 1 : last] - common)
        for y in np.flatnonzero(similar) + x + 1:
            if part[y] != part[x]:
                part[part == part[y]] = part[x]
                links.append((int(ids[x]), int(ids[y])))
    return links


def compare(documents: DataFrame, tasks: DataFrame) -> DataFrame:
    """Links between the documents of each group: columns a and b.

    `tasks` has doc_id, part and tasks, an array with the task and the group inside it for each copy of the document.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                owner, shingles = shingle_sets(texts)
                edges = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(signed(shingles)))
                kept = [batch.column(name).slice(texts.first, len(texts)) for name in ("doc_id", "part", "tasks")]
                yield pa.RecordBatch.from_arrays([*kept, lists], names=["doc_id", "part", "tasks", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        lists = table["shingles"].combine_chunks()
        edges = np.concatenate([[0], np.cumsum(np.array(lists.value_lengths()))]).astype(np.int64)
        shingles = np.array(lists.flatten(), np.int64)
        ids, part, group = (np.array(table[name], np.int64) for name in ("doc_id", "part", "group"))
        limits = [*np.flatnonzero(np.diff(group, prepend=group[:1] - 1)), len(group)]
        links = []
        for start, end in zip(limits[:-1], limits[1:], strict=True):
            links += links_within(ids[start:end], edges[start : end + 1] - edges[start], shingles[edges[start] : edges[end]], part[start:end])
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    kind = "array<struct<task:bigint,group:bigint>>"
    tasks = tasks.select("doc_id", "part", F.col("tasks").cast(kind).alias("tasks"))
    sets = join_facts(documents.select("doc_id", "text"), tasks, "inner").select("doc_id", "part", "tasks", "text")
    sets = sets.mapInArrow(extract, f"doc_id long, part long, tasks {kind}, shingles array<long>")
    sets = sets.select("doc_id", "part", "shingles", F.inline("tasks"))
    return sets.groupBy("task").applyInArrow(link, "a long, b long")


def confirmed_links(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links that join all similar documents of each candidate group; `candidates` has doc_id, component and n_shingles."""
    sizes = candidates.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    sizes = sizes.withColumn("parts", 1 + F.floor(F.col("total") / TASK_SHINGLES))
    bundles = 1 + (candidates.agg(F.sum("n_shingles")).first()[0] or 0) // TASK_SHINGLES
    placed = stored(candidates.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("parts"))))
    # Small groups share a task. The first document of a large group, whose doc_id names it, goes to all its parts.
    bundle = F.struct(F.pmod(F.xxhash64("component"), F.lit(bundles)).alias("task"), F.col("component").alias("group"))
    parts = F.when(F.col("doc_id") == F.col("component"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array("own"))
    spread = F.transform(parts, lambda part: F.struct(F.xxhash64("component", part).alias("task"), part.alias("group")))
    tasks = F.when(F.col("parts") == 1, F.array(bundle)).otherwise(spread)
    links = stored(compare(documents, placed.select("doc_id", F.col("doc_id").alias("part"), tasks.alias("tasks"))))
    large = placed.where("parts > 1")
    if large.isEmpty():
        return links
    # What is not joined with the first document yet is compared with all others, in blocks.
    known = connected_components(links).withColumnRenamed("component", "part").withColumnRenamed("node", "doc_id")
    large = large.join(known, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    large = stored(large.withColumn("rest", F.col("part") != F.col("component")))
    rest = large.where("rest").groupBy("component").agg(F.sum("n_shingles").alias("left_over"))
    large = large.join(rest.withColumn("blocks", 1 + F.floor(F.col("left_over") / TASK_SHINGLES)), "component")
    block = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks"))
    with_rest = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.col("own").alias("part"), other.alias("block")))
    with_all = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(other.alias("part"), block.alias("block")))
    pairs = F.when(F.col("rest"), F.array_union(with_rest, with_all)).otherwise(with_rest)
    tasks = F.transform(pairs, lambda pair: F.struct(F.xxhash64("component", pair).alias("task"), F.lit(0).alias("group")))
    return links.unionAll(compare(documents, large.select("doc_id", "part", tasks.alias("tasks"))))


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """For each document the size of its shingle set and its group: the smallest doc_id linked with it.

    Documents are linked if they share a table key and the Jaccard similarity of
    their sets of word shingles is at least 0.85; they belong together also
    through others. A null or empty text has no shingles and is linked with
    nothing. Rows with the same doc_id count as one document for groups, and
    come back as often as they went in; rows without one keep a null group.
    """
    documents = documents.select("doc_id", "text")
    signed_documents = stored(signatures(documents))
    filled = signed_documents.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "low", "high"]
    copied = filled.groupBy(*same).agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b != last").drop("last")
    copied = stored(copied)
    copied = for_join(copied)
    copies = stored(filled.drop("keys").join(copied, same).where("doc_id != b").select("doc_id", "b"))
    distinct = join_facts(filled, copies.select("doc_id"), "left_anti")
    keyed = distinct.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b != last")
    edges = keyed.join(shared, "key").where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
    candidates = connected_components(edges).withColumnRenamed("node", "doc_id")
    sizes = distinct.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    candidates = stored(candidates.join(sizes, "doc_id"))
    links = confirmed_links(documents, candidates).unionAll(copies.select(F.col("doc_id").alias("a"), "b"))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id").alias("component_id")
    return signed_documents.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", component)
