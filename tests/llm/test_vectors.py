"""Vector codes and hard negatives against plain versions that compare everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.llm import hard_negatives
from cabcarbon.llm.hard_negatives import mine_hard_negatives
from cabcarbon.llm.vector_codes import CELL, Codebook, encode_vectors, learn_codebooks
from cabcarbon.llm.vectors import longest, usable, whole_numbers

SCHEMA = "vec_id long, label int, vector array<long>"


def clustered(count, width, seed, clusters=12):
    """Made-up integer vectors around some centres, with copies among them."""
    random = np.random.default_rng(seed)
    centres = random.normal(0, 60, (clusters, width))
    rows = np.floor(centres[random.integers(0, clusters, count)] + random.normal(0, 12, (count, width))).astype(int)
    rows[count // 2 : count // 2 + count // 10] = rows[0]
    return rows, random.integers(0, 4, count)


def plain_codebooks(rows, parts, entries, rounds):
    cut = rows.reshape(len(rows), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        codes = distance.argmin(2)
        if turn == rounds:
            return books, codes, distance.min(2).sum(1)
        for part in range(parts):
            for entry in range(len(books[part])):
                mine = cut[codes[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(0) // len(mine)


def test_codes_equal_a_full_search(spark):
    rows, labels = clustered(700, 24, seed=1)
    frame = spark.createDataFrame([(i, int(x), row.tolist()) for i, (x, row) in enumerate(zip(labels, rows))], SCHEMA).repartition(5)
    books = learn_codebooks(frame, longest(frame), parts=8, entries=20)
    expected, codes, errors = plain_codebooks(rows, 8, 20, 2)
    assert (books == expected).all()
    found = {r.vec_id: r for r in encode_vectors(frame, books).collect()}
    assert [found[i].codes for i in range(700)] == codes.tolist()
    assert [found[i].error for i in range(700)] == errors.tolist()


def test_cells_leave_few_entries_and_the_nearest_one():
    random = np.random.default_rng(2)
    book = Codebook(random.integers(-200, 200, (64, 3)))
    parts = random.integers(-10 * CELL, 10 * CELL, (5000, 3))
    distance = ((parts[:, None] - book.entries) ** 2).sum(2)
    for _ in range(2):
        entry, least = book.nearest(parts)
        assert (entry == distance.argmin(1)).all() and (least == distance.min(1)).all()
    assert book.possible.mean() < 0.3


def test_codes_of_odd_vectors(spark):
    """Shorter vectors end in zeros, repeated rows come back, an empty table gives nothing."""
    rows = [(1, 3, [5, 5, 5]), (1, 3, [5, 5, 5]), (2, None, [5]), (3, 1, [])]
    frame = spark.createDataFrame(rows, SCHEMA)
    books = learn_codebooks(frame, longest(frame), parts=2)
    assert books.shape == (2, 4, 2)
    found = encode_vectors(frame, books).collect()
    assert sorted(r.vec_id for r in found) == [1, 1, 2, 3] and {r.error for r in found} == {0}
    none = frame.where("vec_id > 9")
    books = learn_codebooks(none, longest(none))
    assert encode_vectors(none, books).collect() == [] and books.size == 0


def test_unusable_vectors_and_rounding_down(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan")]), (5, [float("inf")]), (6, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(usable(F.col("embedding")))
    found = frame.select("vec_id", whole_numbers(F.col("embedding"))).collect()
    assert sorted(map(tuple, found)) == [(1, [128, -1]), (6, [])]


def plain_negatives(ids, labels, rows):
    """Every row of the result, by sorting all rows for each anchor."""
    out = []
    scores = rows @ rows.T
    for a in np.flatnonzero(ids % 10 == 0):
        order = np.lexsort((ids, -scores[a]))
        for p in [x for x in order if labels[x] == labels[a] and x != a][:5]:
            score = int(scores[a, p])
            fits = [x for x in order if labels[x] != labels[a] and 30 * score <= 100 * scores[a, x] <= 90 * score]
            out += [(ids[a], ids[p], rank, ids[x], score, scores[a, x]) for rank, x in enumerate(fits[:10], 1)]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.mark.parametrize("leaf_rows", [40, 5000])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    rows, labels = clustered(600, 8, seed=3)
    ids = np.random.default_rng(4).permutation(900)[:600]
    data = [(int(i), int(x), row.tolist()) for i, x, row in zip(ids, labels, rows)]
    data += [(2000, None, [1] * 8), (2010, 1, None), (None, 1, [1] * 8), data[0]]
    found = mine_hard_negatives(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 10 == 0, leaf_rows)
    assert sorted(map(tuple, found.collect())) == plain_negatives(ids, labels, rows)


def test_the_tree_leaves_out_what_cannot_score(spark):
    rows, _ = clustered(3000, 8, seed=5)
    norm = int((rows**2).sum(1).max())
    tree = hard_negatives.Tree(rows[:1000], len(rows), norm, 100)
    leaf = tree.leaf_of(rows, ranges=True)
    scores = rows[:50] @ rows.T
    least = np.sort(scores, 1)[:, -20]
    anchor, needed = tree.needed(rows[:50], least, scores.max(1))
    pairs = set(zip(anchor.tolist(), needed.tolist()))
    assert all((a, int(leaf[x])) in pairs for a in range(50) for x in np.flatnonzero(scores[a] >= least[a]))
    assert len(pairs) < 0.5 * 50 * tree.leaves


def test_no_vectors_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
