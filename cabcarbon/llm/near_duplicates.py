"""Group documents that share most of their word shingles: an exact Jaccard join.

1. Shingles are put in one order for all documents, common ones last. Two
   documents that are similar enough share several of the first few of each.
   Most documents share fewer with all others together and are left out; the
   rest falls into groups of documents that may be similar.
2. Documents in such groups are cut into parts by the hash of their shingles, so
   many that similar documents must have an equal part. That needs several equal
   shingles at once, so that documents which share one passage only drop out.
3. Inside such a group the join is a T-occurrence search. A document's similar
   partners occur in at least T of the lists of its shingles. The longest lists
   are set aside, the short ones merged and counted, and what occurs often
   enough there is looked up in the long lists (DivideSkip).
4. Links and exact copies make connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.components import connected_components
from cabcarbon.llm.storage import join_facts, stored
from cabcarbon.llm.words import Texts, mixed, signed, split_words, text_slices, window_hashes

SHINGLE_WORDS = 5
#: Similarity from which documents are linked, in percent.
PERCENT = 80
#: Shingles whose frequency is known to every task, at most; the others count as rare.
#: The order of shingles decides how much is compared, never which links are found.
COMMON_SHINGLES = 400_000
#: Shingles of documents that are compared in one task; larger groups are compared block by block.
BLOCK_SHINGLES = 1_000_000
#: Similar documents share one of their first shingles, and one more for so many shingles of the smaller set.
SHINGLES_PER_MATCH = 20
#: Keys that a task chains together before they are shuffled, about.
KEYS_AT_ONCE = 125_000

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, low long, high long, least long, first array<long>"
#: A link is two documents, a and b. A chain is a shingle, one document in a, and its smallest and largest size as one number in b.
CHAIN_SCHEMA = "shingle long, a long, b long"


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle, by text.

    A text of fewer words than a shingle has one, its whole sequence; a text without words has none.
    """
    words = split_words(texts, fold_case=True)
    hashes = window_hashes(words.hashes, SHINGLE_WORDS)
    owner = words.owner[: len(hashes)]
    whole = owner == words.owner[len(words.owner) - len(hashes) :]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    firsts = words.firsts()[short]
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = words.counts[short].astype(np.uint64)
    for place in range(SHINGLE_WORDS - 1):
        own = np.where(place < words.counts[short], padded[firsts + place], np.uint64(0))
        total = mixed(total + own)
    owner, hashes = np.concatenate([owner[whole], short]), np.concatenate([hashes[whole], total])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new].astype(np.int64), hashes[new]


def common_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most documents have, in order, and how many documents have each.

    A batch reports shingles that it holds twice or more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.concatenate([np.zeros(0, np.uint64), *(shingle_sets(texts)[1] for texts in text_slices(batch.column("text")))])
            every.sort()
            # Of equal neighbours keep one, with their number.
            shingles, number = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
            arrays = [pa.array(signed(shingles)), pa.array(number.astype(np.int64) + 1)]
            yield pa.RecordBatch.from_arrays(arrays, names=["shingle", "n"])

    counted = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counted.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()
    shingles = np.array(table["shingle"], np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.array(table["n"], np.int64)[order]


def signatures(documents: DataFrame) -> DataFrame:
    """For each document the size and a 128-bit hash of its shingle set, and the first shingles of it.

    So many come first that a similar document has to share some of its own first (SHINGLES_PER_MATCH).
    `least` is made of two minhashes, which most copies of a text have in common.
    """
    common, frequency = common_shingles(documents)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                size = len(texts)
                owner, shingles = shingle_sets(texts)
                counts = np.bincount(owner, minlength=size)
                sums, least, filled = [], np.zeros(size, np.uint64), np.flatnonzero(counts)
                ends = np.cumsum(counts)
                for salt in (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D):
                    salted = mixed(shingles ^ np.uint64(salt))
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(salted)])
                    sums.append(signed(total[ends] - total[ends - counts]))
                    if len(filled):
                        least[filled] = mixed(least[filled] + np.minimum.reduceat(salted, (ends - counts)[filled]))
                place = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
                often = np.zeros(len(shingles), np.int64)
                if len(common):
                    often = np.where(common[place] == shingles, frequency[place], 0)
                order = np.lexsort((shingles, often, owner))
                rank = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                needed = -(-PERCENT * counts // 100)
                leading = rank < np.repeat(counts - needed + 1 + counts // SHINGLES_PER_MATCH, counts)
                edges = np.concatenate([[0], np.cumsum(np.bincount(owner[leading], minlength=size))]).astype(np.int32)
                first = pa.ListArray.from_arrays(pa.array(edges), pa.array(signed(shingles[order][leading])))
                ids = batch.column("doc_id").slice(texts.first, size)
                arrays = [ids, pa.array(counts.astype(np.int64)), *map(pa.array, sums), pa.array(signed(least)), first]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_shingles", "low", "high", "least", "first"])

    return documents.select("doc_id", "text").mapInArrow(sign, SIGNATURE_SCHEMA)


def fewest_links(links: np.ndarray) -> np.ndarray:
    """Links that hold the same documents together with one row less than there are documents in each group."""
    docs, ends = np.unique(links, return_inverse=True)
    ends = ends.reshape(-1, 2)
    own = np.arange(len(docs))
    root = own.copy()
    while len(ends := ends[root[ends[:, 0]] != root[ends[:, 1]]]):
        joined = root[ends]
        np.minimum.at(root, joined.max(1), joined.min(1))
        while not np.array_equal(above := root[root], root):
            root = above
    return np.stack([docs[root], docs], 1)[root != own]


def first_of_group(links: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The document that `fewest_links` hangs each of `docs` on: itself, if it has no links or others hang on it."""
    if not len(links):
        return docs
    links = links[np.argsort(links[:, 1])]
    place = np.minimum(np.searchsorted(links[:, 1], docs), len(links) - 1)
    return np.where(links[place, 1] == docs, links[place, 0], docs)


def chain(shingle: np.ndarray, smallest: np.ndarray, largest: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Link documents that share a shingle and whose set sizes are near, each to the next larger.

    Returns links that connect the documents of all chains, and for each chain its shingle, smallest and largest size
    and one document. Chains that are connected here name the same document, so that they need no more links later.
    """
    order = np.lexsort((doc, smallest, shingle))
    shingle, smallest, largest, doc = (x[order] for x in (shingle, smallest, largest, doc))
    group = np.cumsum(np.diff(shingle, prepend=shingle[:1]) != 0)
    reach = np.maximum.accumulate(group * (1 << 40) + largest) - group * (1 << 40)
    joined = (np.diff(group) == 0) & (100 * reach[:-1] >= PERCENT * smallest[1:])
    starts = np.flatnonzero(np.concatenate([[True], ~joined])) if len(doc) else np.zeros(0, np.int64)
    links = fewest_links(np.stack([doc[:-1][joined], doc[1:][joined]], 1))
    top = np.maximum.reduceat(largest, starts) if len(doc) else largest
    return links, shingle[starts], smallest[starts], top, first_of_group(links, doc[starts])


def _chained(links: np.ndarray, shingle: np.ndarray, smallest: np.ndarray, largest: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """Links as rows without a shingle, then chains."""
    columns = (
        pa.concat_arrays([pa.nulls(len(links), pa.int64()), pa.array(shingle)]),
        pa.array(np.concatenate([links[:, 0], doc])),
        pa.array(np.concatenate([links[:, 1], (smallest << 32) + largest])),
    )
    return pa.RecordBatch.from_arrays(list(columns), names=["shingle", "a", "b"])


def keys_of(batches: Iterator[pa.RecordBatch], about: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Key, the number `about` its document, and document of each entry of the array keys, for about KEYS_AT_ONCE keys at a time."""
    for batch in batches:
        total = len(batch.column("keys").flatten())
        step = max(1, batch.num_rows * KEYS_AT_ONCE // max(total, 1))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            lists = part.column("keys")
            repeat = np.array(lists.value_lengths().fill_null(0))
            number, doc = (np.repeat(np.array(part.column(name), np.int64), repeat) for name in (about, "doc_id"))
            yield np.array(lists.flatten(), np.int64), number, doc


def chains_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the documents of each batch: rows of CHAIN_SCHEMA from doc_id, n_shingles and the array keys.

    So of a key that very many documents have only a row or a few for each batch are shuffled.
    """
    for key, size, doc in keys_of(batches, "n_shingles"):
        yield _chained(*chain(key, size, size, doc))


def with_equal_ends(documents: DataFrame) -> DataFrame:
    """Documents whose smallest or largest key is also that of another one of about their size: column doc_id.

    Most similar documents are among them, and few others.
    """
    size = F.floor(4 * F.log("n_shingles")).alias("size")
    ends = stored(documents.select("doc_id", size, F.explode(F.array(F.array_min("keys"), F.array_max("keys"))).alias("end")))
    shared = ends.groupBy("size", "end").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a != b")
    return ends.join(shared, ["size", "end"], "left_semi").select("doc_id").distinct()


def with_enough_matches(documents: DataFrame) -> DataFrame:
    """The documents that may have a similar one: column doc_id, from doc_id, n_shingles and the array keys.

    Keys are the first shingles of `signatures`. Similar documents share as many as the
    smaller one must, so a document that shares fewer with all others together has none.
    Every task that meets a document's matches reports them, which makes many rows for a
    similar one. So those that `with_equal_ends` finds are taken as they are, and not counted.
    """
    found = stored(with_equal_ends(documents))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, counted, doc in keys_of(batches, "counted"):
            order = np.argsort(key)
            key, counted, doc = key[order], counted[order] == 1, doc[order]
            first = np.diff(key, prepend=key[:1]) != 0
            first[:1] = True
            alone = first & np.append(first[1:], True)
            # A key that several documents have here is shuffled once, without a document, and counts for them at once.
            matched, number = np.unique(doc[~alone & counted], return_counts=True)
            columns = (
                pa.concat_arrays([pa.array(key[first]), pa.nulls(len(matched), pa.int64())]),
                pa.concat_arrays([pa.array(doc[first], mask=~(alone & counted)[first]), pa.array(matched)]),
                pa.concat_arrays([pa.nulls(np.count_nonzero(first), pa.int64()), pa.array(number.astype(np.int64))]),
            )
            yield pa.RecordBatch.from_arrays(list(columns), names=["key", "doc_id", "n"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, named = [], [], []
        for batch in batches:
            counted = batch.filter(batch.column("key").is_null())
            yield counted.select(["doc_id", "n"])
            keyed = batch.filter(batch.column("key").is_valid())
            keys.append(np.array(keyed.column("key"), np.int64))
            docs.append(np.array(keyed.column("doc_id").fill_null(0), np.int64))
            named.append(np.array(keyed.column("doc_id").is_valid()))
        if keys:
            key, doc, name = (np.concatenate(column) for column in (keys, docs, named))
            order = np.argsort(key)
            same = np.diff(key[order]) == 0
            shared = np.zeros(len(key), bool)
            shared[order[1:][same]] = shared[order[:-1][same]] = True
            matched, number = np.unique(doc[shared & name], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(matched), pa.array(number.astype(np.int64))], names=["doc_id", "n"])

    marked = join_facts(documents.select("doc_id", "keys"), found.withColumn("counted", F.lit(0)))
    marked = marked.select("doc_id", F.coalesce("counted", F.lit(1)).alias("counted"), "keys")
    rows = marked.mapInArrow(within, "key long, doc_id long, n long").repartition(F.coalesce("key", "doc_id"))
    matches = rows.mapInArrow(across, "doc_id long, n long").groupBy("doc_id").agg(F.sum("n").alias("n"))
    least = F.expr(f"1 + n_shingles * {PERCENT} div {100 * SHINGLES_PER_MATCH}")
    enough = documents.select("doc_id", "n_shingles").join(matches, "doc_id").where(F.col("n") >= least)
    return enough.select("doc_id").unionAll(found).distinct()


def links_of_chains(chains: DataFrame) -> DataFrame:
    """Links that hold together all documents of near sizes that share a key: columns a and b.

    `chains` has the rows that `chains_within` makes.
    """

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, links = [], np.zeros((0, 2), np.int64)
        for batch in batches:
            keyed, linked = (batch.filter(keep) for keep in (batch.column("shingle").is_valid(), batch.column("shingle").is_null()))
            shingle, doc, sizes = (np.array(column, np.int64) for column in keyed.columns)
            parts.append([shingle, sizes >> 32, sizes & 0xFFFFFFFF, doc])
            if linked.num_rows:
                found = np.stack([np.array(linked.column(name), np.int64) for name in ("a", "b")], 1)
                links = fewest_links(np.concatenate([links, found]))
        if parts:
            columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
            parts.clear()
            links = fewest_links(np.concatenate([links, chain(*columns)[0]]))
            yield pa.RecordBatch.from_arrays([pa.array(links[:, side].copy()) for side in (0, 1)], names=["a", "b"])

    return chains.repartition(F.coalesce("shingle", "a")).mapInArrow(across, "a long, b long")


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Documents that can be similar are in the same class or in neighbouring ones."""
    return np.floor(np.log(sizes) / np.log(100 / PERCENT) + 1e-9).astype(np.int64)


def equal_parts(owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which similar documents share one: text and key, by text.

    Two similar documents of a class and the next differ in at most so many
    shingles; of more parts than that, some must be equal. In an order that is
    the same for all documents, the first equal part of two comes after no more
    parts than can differ. So each document needs one key more than that.
    Parts with few shingles are often equal by chance and come last.
    """
    texts, keys = [], []
    for lower in (0, 1):
        scheme = np.zeros(len(counts), np.int64)
        scheme[counts > 0] = size_class(counts[counts > 0]) - lower
        # The smaller of a pair has fewer shingles than the next class begins with.
        smaller = np.ceil((100 / PERCENT) ** (scheme + 1) + 1e-6)
        differ = np.floor(smaller * (1 + 100 / PERCENT) * (100 - PERCENT) / (100 + PERCENT) + 1e-6).astype(np.int64)
        parts = differ + 1 + differ // 2
        part = (mixed(shingles ^ np.uint64(0x632BE59BD9B4E019)) % parts[owner].astype(np.uint64)).astype(np.int64)
        begins = np.cumsum(parts) - parts
        slot = begins[owner] + part
        filled = np.bincount(slot, minlength=parts.sum())
        order = np.argsort(slot, kind="stable")
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles[order]))])
        ends = np.cumsum(filled)
        text = np.repeat(np.arange(len(counts)), parts)
        number = np.arange(parts.sum()) - np.repeat(begins, parts)
        name = (scheme[text] * (1 << 32) + number).astype(np.uint64)
        key = mixed(sums[ends] - sums[ends - filled] + mixed(name))
        own_differ = counts * (1 + 100 / PERCENT) * (100 - PERCENT) / (100 + PERCENT)
        needed = np.where(counts > 0, np.minimum(np.floor(own_differ + 1e-6).astype(np.int64), differ) + 1, 0)
        # Texts stay in place, so that the numbers of their parts are the ranks, too.
        order = np.lexsort((key, -filled, text))[number < needed[text]]
        texts.append(text[order])
        keys.append(key[order])
    text, key = np.concatenate(texts), np.concatenate(keys)
    order = np.argsort(text, kind="stable")
    return text[order], key[order]


def chains_of_parts(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Chains by the keys of `equal_parts` for the documents in `candidates`; keys differ between components.

    Keys are made and chained in one pass, so that a task keeps one Python worker and not two.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                size = len(texts)
                owner, shingles = shingle_sets(texts)
                counts = np.bincount(owner, minlength=size)
                text, key = equal_parts(owner, shingles, counts)
                component = np.array(batch.column("component").slice(texts.first, size), np.int64)
                key = mixed(key + mixed(component.view(np.uint64))[text])
                edges = np.searchsorted(text, np.arange(size + 1)).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array(edges), pa.array(signed(key)))
                ids = batch.column("doc_id").slice(texts.first, size)
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts), keys], names=["doc_id", "n_shingles", "keys"])

    texts = join_facts(documents.select("doc_id", "text"), candidates, "inner")
    return texts.mapInArrow(lambda batches: chains_within(extract(batches)), CHAIN_SCHEMA)


def similar_pairs(ids: np.ndarray, edges: np.ndarray, shingles: np.ndarray) -> list[tuple[int, int]]:
    """Links between documents of one group that join all similar ones, by DivideSkip.

    Document i has the distinct shingles[edges[i]:edges[i + 1]]. Documents that
    are already connected are not compared again, so that a large group of near
    copies costs little more than its size.
    """
    sizes = np.diff(edges)
    order = np.lexsort((ids, sizes))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    total = len(ids)
    _, token = np.unique(shingles, return_inverse=True)
    keys = np.sort(token * total + np.repeat(rank, sizes))
    starts, sizes = edges[:-1][order], sizes[order]
    lists = np.bincount(token)
    part = np.arange(total)
    links = []
    for x in range(total):
        size = int(sizes[x])
        least = -(-2 * PERCENT * size // (100 + PERCENT))
        own = token[starts[x] : starts[x] + size]
        own = own[lists[own] > 1]
        if len(own) < least:
            continue
        last = int(np.searchsorted(sizes, 100 * size // PERCENT, side="right"))
        low, high = np.searchsorted(keys, own * total + x + 1), np.searchsorted(keys, own * total + last)
        length = high - low
        if np.count_nonzero(length) < least:
            continue
        by_length = np.argsort(length, kind="stable")
        aside = int(0.7 * (least - 1))
        short, long = by_length[: len(own) - aside], own[by_length[len(own) - aside :]]
        count = length[short]
        entries = np.arange(count.sum()) + np.repeat(low[short] - (np.cumsum(count) - count), count)
        occurs = np.bincount(keys[entries] % total - x, minlength=1)
        near = np.flatnonzero(occurs >= least - aside)
        near = near[np.argsort(-occurs[near], kind="stable")]
        while len(near := near[part[near + x] != part[x]]):
            some, near = near[:64], near[64:]
            wanted = long * total + (some + x)[:, None]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            overlap = occurs[some] + (keys[place] == wanted).sum(1)
            for y in (some + x)[100 * overlap >= PERCENT * (size + sizes[some + x] - overlap)]:
                if part[y] != part[x]:
                    part[part == part[y]] = part[x]
                    links.append((int(ids[order[x]]), int(ids[order[y]])))
    return links


def similar_links(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare the documents of each candidate group; `candidates` has doc_id, component and n_shingles."""
    sizes = candidates.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    blocks = (1 + F.floor(F.col("total") / BLOCK_SHINGLES)).cast("int")
    sizes = sizes.select("component", blocks.alias("blocks"))
    total = candidates.agg(F.sum("n_shingles")).first()[0] or 0
    bundles = 1 + total // BLOCK_SHINGLES
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Small groups share a task. A large one is cut into blocks, and each pair of blocks is a task.
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    bundle = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component") + bundles)
    tasks = F.transform(others, lambda pair: F.xxhash64(bundle, pair))
    placed = stored(candidates.join(sizes, "component").select("doc_id", tasks.alias("tasks")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                owner, shingles = shingle_sets(texts)
                edges = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(signed(shingles)))
                kept = [batch.column(name).slice(texts.first, len(texts)) for name in ("doc_id", "tasks")]
                yield pa.RecordBatch.from_arrays([*kept, lists], names=["doc_id", "tasks", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        lists = table["shingles"].combine_chunks()
        edges = np.concatenate([[0], np.cumsum(np.array(lists.value_lengths()))]).astype(np.int64)
        links = similar_pairs(np.array(table["doc_id"], np.int64), edges, np.array(lists.flatten(), np.int64))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sets = join_facts(documents.select("doc_id", "text"), placed, "inner")
    sets = sets.mapInArrow(extract, "doc_id long, tasks array<long>, shingles array<long>")
    sets = sets.select("doc_id", "shingles", F.explode("tasks").alias("task"))
    return sets.groupBy("task").applyInArrow(compare, "a long, b long")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """For each document the size of its shingle set and its group: the smallest doc_id linked with it.

    Documents are linked if the Jaccard similarity of their sets is at least 0.8,
    and belong together also through others. A null or empty text has no
    shingles and is linked with nothing. Rows with the same doc_id count as one
    document for groups, and come back as often as they went in.
    """
    documents = documents.select("doc_id", "text")
    signed_documents = stored(signatures(documents))
    same = signed_documents.where("n_shingles > 0").groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("b"))
    copies = signed_documents.drop("first", "least").join(same, ["n_shingles", "low", "high"]).where("doc_id != b")
    copies = stored(copies.select("doc_id", "b"))
    distinct = join_facts(signed_documents.where("n_shingles > 0"), copies.select("doc_id"), "left_anti")
    matched = stored(with_enough_matches(distinct.select("doc_id", "n_shingles", F.col("first").alias("keys"))))
    distinct = join_facts(distinct, matched, "left_semi")
    # One document stands for those that have `least` in common. So tasks that meet different copies
    # of a text name the same document, and no links between the tasks' choices are left to make.
    heads = distinct.groupBy("least").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head != last")
    heads = stored(distinct.join(heads, "least").select("doc_id", "head").distinct())
    known = join_facts(distinct, heads).select(F.coalesce("head", "doc_id").alias("doc_id"), "n_shingles", F.col("first").alias("keys"))
    links = links_of_chains(known.mapInArrow(chains_within, CHAIN_SCHEMA))
    links = links.unionAll(heads.where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    coarse = stored(connected_components(links).withColumnRenamed("node", "doc_id"))
    chains = chains_of_parts(documents, coarse)
    candidates = connected_components(links_of_chains(chains)).withColumnRenamed("node", "doc_id")
    sizes = distinct.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    candidates = stored(candidates.join(sizes, "doc_id"))
    links = similar_links(documents, candidates).unionAll(copies.select(F.col("doc_id").alias("a"), "b"))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id").alias("component_id")
    return signed_documents.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", component)


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays, once."""
    groups = stored(group_near_duplicates(documents))
    rows = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    dropped = rows.where("component_id != doc_id").select("doc_id")
    repeated = rows.where("component_id = doc_id and n > 1").select("doc_id")
    once = join_facts(documents, dropped.unionAll(repeated), "left_anti")
    return once.unionByName(join_facts(documents, repeated, "inner").select(documents.columns).dropDuplicates(["doc_id"]))
