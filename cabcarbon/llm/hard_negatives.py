"""Hard negatives: rows of another label that score just below an anchor's positives.

A multiway tree cuts the vectors into leaves: a node holds some split points,
and a vector goes down to the nearest one. Each split point knows the range of
its distances to the vectors under each of its siblings. A search asks for
scores (inner products) in a window. For vectors that are lifted to equal norm
such a window is a ring around the anchor, and a sibling is left out if its
range, seen from any split point, misses the ring. The leaves that remain are
searched exactly, so that the tree decides what is compared, never the result.

Split points come from a bounded sample; every row is in a leaf. Anchors travel
to the leaves that they need, and a leaf with very many rows is dealt out over
several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.storage import stored
from cabcarbon.llm.vectors import longest, matrix
from cabcarbon.operators.joins import join_dimension

#: Split points of a node.
BRANCHES = 16
#: Rows that the split points are chosen from, at most.
SAMPLE_ROWS = 4096
#: A leaf is split as long as it has about so many rows, and dealt out over tasks beyond twice as many.
LEAF_ROWS = 8192
#: Anchors that travel together.
ANCHOR_ROWS = 4096
#: Anchors whose scores with a leaf are held at a time.
ANCHORS_AT_ONCE = 256
#: Distances are compared with this much room for rounding.
ROOM = 1e-3

POSITIVES = 5
NEGATIVES = 10
#: A negative scores at least and at most so many hundredths of the positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90

#: The windows of scores that an anchor asks for, each with the positive that it belongs to.
WINDOWS = "array<struct<id:bigint,score:bigint,least:bigint,most:bigint>>"
FOUND_SCHEMA = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"


@dataclass
class Node:
    """Split points, what lies under each, and `near[i, j]` and `far[i, j]`: distances from point i to what lies under j."""

    points: np.ndarray
    lifted: np.ndarray
    below: list[int]
    near: np.ndarray = field(init=False)
    far: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.near, self.far = np.full((2, len(self.points), len(self.points)), np.inf)
        self.far = -self.far


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact; in floating point where that is exact too."""
    largest = [float(np.abs(x).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * max(a.shape[1], 1) < 2**52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class Tree:
    """Nodes by number; `below` has a node's number, or the number of a leaf as -1 - leaf."""

    def __init__(self, sample: np.ndarray, rows: int, norm: int, leaf_rows: int) -> None:
        self.norm, self.nodes, self.leaves = norm, [], 0
        self.root = self._grow(sample, rows / max(len(sample), 1), leaf_rows)

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """The component that gives each vector the norm of the longest one."""
        return np.sqrt(np.maximum(self.norm - (rows.astype(np.float64) ** 2).sum(1), 0))

    def _grow(self, sample: np.ndarray, share: float, leaf_rows: int) -> int:
        points = self._far_apart(sample) if len(sample) * share > leaf_rows else sample[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node = Node(points, self.lift(points), [])
        number = len(self.nodes)
        self.nodes.append(node)
        nearest = self.distances(node, sample).argmin(1)
        node.below = [self._grow(sample[nearest == branch], share, leaf_rows) for branch in range(len(points))]
        return number

    def _far_apart(self, sample: np.ndarray) -> np.ndarray:
        """Split points, each the one farthest from those before it."""
        chosen = [0]
        least = np.full(len(sample), np.inf)
        while len(chosen) < min(BRANCHES, len(sample)):
            least = np.minimum(least, ((sample - sample[chosen[-1]]).astype(np.float64) ** 2).sum(1))
            if least.max() == 0:
                break
            chosen.append(int(least.argmax()))
        return sample[chosen]

    def distances(self, node: Node, rows: np.ndarray, lifted: np.ndarray | None = None) -> np.ndarray:
        """Distances of lifted rows from the split points of a node."""
        lifted = self.lift(rows) if lifted is None else lifted
        square = (rows.astype(np.float64) ** 2).sum(1) + lifted**2
        products = dot(rows, node.points) + lifted[:, None] * node.lifted
        return np.sqrt(np.maximum(square[:, None] + self.norm - 2 * products, 0))

    def leaf_of(self, rows: np.ndarray, ranges: bool = False) -> np.ndarray:
        """The leaf of each row; with `ranges`, nodes widen their distances by them."""
        leaf = np.zeros(len(rows), np.int32)
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            number, some = waiting.pop()
            if number < 0:
                leaf[some] = -1 - number
                continue
            node = self.nodes[number]
            distance = self.distances(node, rows[some])
            branch = distance.argmin(1)
            for below in np.unique(branch):
                mine = branch == below
                if ranges:
                    node.near[:, below] = np.minimum(node.near[:, below], distance[mine].min(0))
                    node.far[:, below] = np.maximum(node.far[:, below], distance[mine].max(0))
                waiting.append((node.below[below], some[mine]))
        return leaf

    def needed(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchor and leaf wherever a leaf may hold a row with a score in the anchor's window."""
        square = (anchors.astype(np.float64) ** 2).sum(1) + self.norm
        inner = np.sqrt(np.maximum(square - 2.0 * most, 0)) - ROOM
        outer = np.sqrt(np.maximum(square - 2.0 * least, 0)) + ROOM
        found, waiting = [], [(self.root, np.flatnonzero(least <= most))]
        while waiting:
            number, some = waiting.pop()
            if number < 0:
                found.append((some, np.full(len(some), -1 - number)))
                continue
            node = self.nodes[number]
            distance = self.distances(node, anchors[some], np.zeros(len(some)))[:, :, None]
            ring = [x[some, None, None] for x in (inner, outer)]
            apart = (node.far < np.maximum(ring[0] - distance, distance - ring[1])) | (node.near > distance + ring[1])
            stays = ~apart.any(1)
            waiting += [(below, some[stays[:, branch]]) for branch, below in enumerate(node.below) if stays[:, branch].any()]
        return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, the smaller id first among equal ones."""
    if len(scores) > 4 * count:
        # All that score as high as the last one wanted stay in.
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _with(frame: DataFrame, more: str) -> str:
    return ", ".join([*(f"{name} {kind}" for name, kind in frame.dtypes), more])


@dataclass
class Sample:
    """Some of the rows, known to every task: what they score is a least value for the best of all rows."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray


def plant(vectors: DataFrame, width: int, leaf_rows: int) -> tuple[Tree, Sample, DataFrame]:
    """A tree over all rows, the sample that its split points come from, and the rows with their leaf."""
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    rows, norm = vectors.agg(F.count("*"), F.max(square)).first()
    some = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    sample = Sample(np.array(some["vec_id"], np.int64), np.array(some["label"]), matrix(some["vector"], width))
    tree = Tree(sample.rows, rows, norm or 0, leaf_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(matrix(batch.column("vector"), width))))

    placed = stored(vectors.mapInArrow(place, _with(vectors, "leaf int")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.leaf_of(matrix(batch.column("vector"), width), ranges=True)
        for number, node in enumerate(tree.nodes):
            i, j = np.nonzero(node.near <= node.far)
            columns = [np.full(len(i), number), i, j, node.near[i, j], node.far[i, j]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["node", "i", "j", "near", "far"])

    if tree.nodes:
        ranges = placed.select("vector").mapInArrow(measure, "node long, i long, j long, near double, far double")
        # One row for each pair of split points of a node.
        for node, i, j, near, far in ranges.groupBy("node", "i", "j").agg(F.min("near"), F.max("far")).collect():
            tree.nodes[node].near[i, j], tree.nodes[node].far[i, j] = near, far
    return tree, sample, placed


def best_in_windows(
    ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray, least: np.ndarray, most: np.ndarray, count: int
) -> list[np.ndarray]:
    """For each window of scores the places of its best allowed rows."""
    places = np.flatnonzero(allowed & (scores >= least.min()) & (scores <= most.max())) if len(least) else np.zeros(0, int)
    inside, own = scores[places], ids[places]
    found = []
    for low, high in zip(least, most, strict=True):
        some = np.flatnonzero((inside >= low) & (inside <= high))
        found.append(places[some[best(own[some], inside[some], count)]])
    return found


def search(tree: Tree, sample: Sample, placed: DataFrame, anchors: DataFrame, same_label: bool, count: int, width: int) -> DataFrame:
    """The best rows of the same or of other labels in each window of each anchor, by FOUND_SCHEMA, with their rank.

    `anchors` has vec_id, label, vector, leaf and windows, an array of id, score, least and most.
    """

    def allowed(ids: np.ndarray, labels: np.ndarray, own_id: int, own_label: int) -> np.ndarray:
        return (labels == own_label) & (ids != own_id) if same_label else labels != own_label

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ANCHORS_AT_ONCE):
                part = batch.slice(start, ANCHORS_AT_ONCE)
                rows = matrix(part.column("vector"), width)
                scores = dot(rows, sample.rows)
                lists = part.column("windows").to_pylist()
                least, most = np.full(len(rows), 1), np.full(len(rows), 0)
                for at, (own_id, own_label) in enumerate(zip(part.column("vec_id").to_pylist(), part.column("label").to_pylist(), strict=True)):
                    limits = np.array([(x["least"], x["most"]) for x in lists[at]], np.int64).reshape(-1, 2)
                    fits = allowed(sample.ids, sample.labels, own_id, own_label)
                    for window, found in zip(lists[at], best_in_windows(sample.ids, scores[at], fits, *limits.T, count), strict=True):
                        if len(found) == count:
                            window["least"] = int(scores[at, found[-1]])
                    if lists[at]:
                        least[at], most[at] = min(x["least"] for x in lists[at]), max(x["most"] for x in lists[at])
                anchor, leaf = tree.needed(rows, least, most)
                order = np.argsort(anchor, kind="stable")
                edges = np.searchsorted(anchor[order], np.arange(len(rows) + 1)).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(edges), pa.array(leaf[order].astype(np.int32)))
                at = part.schema.get_field_index("windows")
                part = part.set_column(at, part.schema.field(at), pa.array(lists, part.schema.field(at).type))
                yield part.append_column("leaves", leaves)

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, labels, vectors = np.array(rows["vec_id"], np.int64), np.array(rows["label"]), matrix(rows["vector"], width)
        out = [(0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for start in range(0, len(asked), ANCHORS_AT_ONCE):
            part = asked.slice(start, ANCHORS_AT_ONCE)
            scores = dot(matrix(part["vector"], width), vectors)
            for at, anchor in enumerate(part.select(["vec_id", "label", "windows"]).to_pylist()):
                limits = np.array([(x["least"], x["most"]) for x in anchor["windows"]], np.int64).reshape(-1, 2)
                fits = allowed(ids, labels, anchor["vec_id"], anchor["label"])
                places = best_in_windows(ids, scores[at], fits, *limits.T, count)
                for window, found in zip(anchor["windows"], places, strict=True):
                    out.append((anchor["vec_id"], window["id"], window["score"], ids[found], scores[at, found]))
        repeat = [len(x[3]) for x in out]
        known = [np.repeat(np.array([x[column] for x in out], np.int64), repeat) for column in range(3)]
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "found_score"]
        return pa.table([*known, *(np.concatenate([x[column] for x in out]) for column in (3, 4))], names=names)

    routed = stored(anchors.mapInArrow(route, _with(anchors, "leaves array<int>")))
    plan = _deal_out(placed, routed)
    spread = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    routed = routed.join(plan.select("leaf", F.col("first").alias("block"), F.col("blocks").alias("parts")), "leaf")
    routed = routed.withColumn("block", F.col("block") + spread)
    asked = routed.select("vec_id", "label", "vector", "windows", "block", F.explode("leaves").alias("leaf"))
    asked = asked.join(plan.select("leaf", "parts"), "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Rows are copied only for the groups of anchors that need their leaf.
    visits = routed.select(F.explode("leaves").alias("leaf"), "block").groupBy("leaf").agg(F.collect_set("block").alias("visits"))
    rows = placed.join(plan.select("leaf", "parts"), "leaf").withColumn("part", spread)
    rows = join_dimension(rows, visits, ["leaf"]).select("vec_id", "label", "vector", "leaf", "part", F.explode("visits").alias("block"))
    task = ["leaf", "part", "block"]
    found = rows.groupBy(*task).cogroup(asked.groupBy(*task)).applyInArrow(compare, FOUND_SCHEMA)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _deal_out(placed: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each leaf the number of parts its rows are dealt to, and which blocks of anchors its own ones belong to."""
    rows = dict(placed.groupBy("leaf").count().collect())
    own = dict(anchors.groupBy("leaf").count().collect())
    plan, before = [], 0
    for leaf in sorted(rows):
        number = own.get(leaf, 0)
        blocks = -(-number // ANCHOR_ROWS) or 1
        plan.append((leaf, max(1, rows[leaf] // LEAF_ROWS), before // ANCHOR_ROWS, blocks))
        before += number if blocks == 1 else blocks * ANCHOR_ROWS
    # One row for each leaf, of which there are no more than rows in the sample.
    return F.broadcast(placed.sparkSession.createDataFrame(plan, "leaf int, parts int, first int, blocks int"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """For each anchor and each of its best POSITIVES rows of the same label, the best NEGATIVES rows of other labels.

    `vectors` has vec_id, label and vector, an array of whole numbers; `is_anchor`
    is a condition on vec_id. A negative scores from 30 to 90 % of the positive.
    Columns: anchor_id, positive_id, rank, negative_id and the scores. Equal
    scores come in the order of vec_id. Rows without a label or vector take no
    part; of rows with the same vec_id the first by label and vector counts, and
    shorter vectors are followed by zeros. Anchors without positives, or
    positives without negatives, have no rows.
    """
    vectors = vectors.where("vec_id is not null and label is not null and vector is not null")
    first = F.min(F.struct("label", "vector")).alias("first")
    vectors = stored(vectors.groupBy("vec_id").agg(first).select("vec_id", F.col("first.label").cast("long").alias("label"), "first.vector"))
    width = longest(vectors)
    tree, sample, placed = plant(vectors, width, leaf_rows)
    every = F.array(F.struct(F.lit(0), F.lit(0), F.lit(-(2**62)), F.lit(2**62))).cast(WINDOWS)
    anchors = placed.where(is_anchor)
    positives = search(tree, sample, placed, anchors.withColumn("windows", every), True, POSITIVES, width)
    score = F.col("found_score")
    # Rounded to whole scores: 30 % up, 90 % down.
    window = F.struct("found_id", score, F.ceil(score * LEAST_PERCENT / 100), F.floor(score * MOST_PERCENT / 100))
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).cast(WINDOWS).alias("windows"))
    anchors = anchors.join(windows, "vec_id")
    found = search(tree, sample, placed, anchors, False, NEGATIVES, width)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("found_score").alias("negative_score"),
    )
