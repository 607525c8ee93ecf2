"""A toxicity classifier that does not mind which group a text mentions.

Training sentences that name a group get a counterfactual: the same text with
the group's name swapped for another's. A penalty on the difference of the two
scores keeps the classifier from reading toxicity into neutral mentions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.storage import join_facts
from cabcarbon.llm.words import Texts, mixed, split_runs, text_slices

#: Groups whose names are swapped for one another, one tuple for each kind of group: English, German, French, Spanish.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight"),
    ("black", "white"),
    ("muslim", "christian", "jewish", "hindu"),
    ("muslims", "christians", "jews", "hindus"),
    ("immigrants", "locals"),
    ("young", "old"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("schwule", "heteros"),
    ("schwarze", "weiße"),
    ("muslime", "christen", "juden", "hindus"),
    ("ausländer", "einheimische"),
    ("junge", "alte"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("homosexuels", "hétérosexuels"),
    ("noirs", "blancs"),
    ("musulmans", "chrétiens", "juifs", "hindous"),
    ("étrangers", "français"),
    ("jeunes", "vieux"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("homosexuales", "heterosexuales"),
    ("negros", "blancos"),
    ("musulmanes", "cristianos", "judíos", "hindúes"),
    ("extranjeros", "españoles"),
    ("jóvenes", "viejos"),
)
#: Labelled documents the classifier is fitted on, at most; taken by a hash of their ids.
MAX_TRAINING_ROWS = 20_000
#: Hash buckets for features, and how many of the most telling the classifier keeps.
BUCKETS = 1 << 18
KEPT_FEATURES = 2_000
#: A word counts as itself and by its first bytes, which many word forms share.
PREFIX_BYTES = (5, 6, 7, 8)
COUNTERFACTUAL_WEIGHT = 5.0

_LETTER = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])

SCORE_SCHEMA = "doc_id long, score double, predicted int"


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of each word (one row for each word), its text, and its hash."""
    words = split_runs(texts, _LETTER[texts.data], fold_case=True)
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    packed = np.zeros(len(words.starts), np.uint64)
    columns = [words.hashes]
    for place in range(max(PREFIX_BYTES)):
        letter = padded[words.starts + place]
        letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter)
        letter[words.starts + place >= words.ends] = 0
        packed |= letter.astype(np.uint64) << np.uint64(8 * place)
        if place + 1 in PREFIX_BYTES:
            columns.append(packed * np.uint64(2 * place + 3))
    buckets = mixed(np.stack(columns, 1)) % np.uint64(BUCKETS)
    return buckets.astype(np.int32), words.owner, words.hashes


class Swaps:
    """Replaces the features of group names by those of another group of the same kind."""

    def __init__(self, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> None:
        terms = [(term, group[(place + 1) % len(group)]) for group in groups for place, term in enumerate(group)]
        names, others = zip(*terms) if terms else ((), ())
        self.hashes = self._features(names)[1]
        self.features = self._features(others)[0]
        order = np.argsort(self.hashes)
        self.hashes, self.features = self.hashes[order], self.features[order]

    @staticmethod
    def _features(names: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        found = [word_features(texts) for texts in text_slices(pa.array([" ".join(names)], pa.string()))]
        return found[0][0], found[0][2]

    def swapped(self, features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return features
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        named = self.hashes[place] == hashes
        features = features.copy()
        features[named] = self.features[place[named]]
        return features


def count_features(training: DataFrame) -> DataFrame:
    """For each bucket, how many toxic and how many other documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            toxic = np.array(batch.column("toxic"), np.int64)
            for texts in text_slices(batch.column("text")):
                features, owner, _ = word_features(texts)
                key = np.unique(features + owner[:, None].astype(np.int64) * BUCKETS)
                label = toxic[texts.first + key // BUCKETS]
                for value in (0, 1):
                    totals[value] += np.bincount(key[label == value] % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(totals.sum(0))
        arrays = [pa.array(seen.astype(np.int32)), pa.array(totals[1][seen]), pa.array(totals[0][seen])]
        yield pa.RecordBatch.from_arrays(arrays, names=["bucket", "toxic", "other"])

    counted = training.mapInArrow(count, "bucket int, toxic long, other long")
    return counted.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def telling_features(counts: DataFrame, toxic_rows: int, other_rows: int) -> np.ndarray:
    """The buckets whose share of toxic documents departs most from the average."""
    table = counts.toArrow()
    toxic, other = (np.array(table[name], float) for name in ("toxic", "other"))
    total, share = toxic + other, toxic_rows / max(1, toxic_rows + other_rows)
    surprise = np.abs(toxic - share * total) / np.sqrt(total * share * (1 - share) + 1)
    chosen = np.argsort(-surprise, kind="stable")[:KEPT_FEATURES]
    return np.sort(np.array(table["bucket"], np.int32)[chosen])


def feature_values(features: np.ndarray, owner: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, column and value of each kept feature: a damped count."""
    place = column[features]
    row, slot = np.nonzero(place >= 0)
    key, count = np.unique(owner[row].astype(np.int64) * KEPT_FEATURES + place[row, slot], return_counts=True)
    return key // KEPT_FEATURES, key % KEPT_FEATURES, np.log1p(count)


def fit(training: DataFrame, kept: np.ndarray) -> np.ndarray:
    """Weights of the kept features, then the intercept.

    Only the kept features of at most MAX_TRAINING_ROWS documents come to the
    driver: a few hundred small numbers for each.
    """
    column = np.full(BUCKETS, -1, np.int32)
    column[kept] = np.arange(len(kept))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swaps = Swaps()
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                features, owner, hashes = word_features(texts)
                size = len(texts)
                sides = []
                for side in (features, swaps.swapped(features, hashes)):
                    row, col, value = feature_values(side, owner, column)
                    edges = np.searchsorted(row, np.arange(size + 1)).astype(np.int32)
                    for data in (col.astype(np.int16), value.astype(np.float32)):
                        sides.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(data)))
                labels = batch.column("toxic").slice(texts.first, size)
                yield pa.RecordBatch.from_arrays([labels, *sides], names=["toxic", "c0", "v0", "c1", "v1"])

    schema = "toxic int, c0 array<short>, v0 array<float>, c1 array<short>, v1 array<float>"
    table = training.mapInArrow(extract, schema).toArrow().combine_chunks()
    labels = np.array(table["toxic"], float)
    sides = []
    for side in "01":
        lists = table[f"c{side}"].combine_chunks()
        rows = np.repeat(np.arange(len(labels)), np.array(lists.value_lengths().fill_null(0)))
        sides.append((rows, np.array(lists.flatten(), np.int64), np.array(table[f"v{side}"].combine_chunks().flatten())))
    return descend(labels, sides, len(kept))


def descend(labels: np.ndarray, sides: list[tuple], width: int, steps: int = 300) -> np.ndarray:
    """Logistic regression by Adam, with the swapped texts' score differences penalised."""
    size = len(labels)
    weights, speed, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    weights[-1] = np.log(share / (1 - share))
    # Toxic documents are rare; their errors weigh as much in total as the others'.
    balance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / size
    for step in range(1, steps + 1):
        scores = [np.bincount(r, weights=weights[c] * v, minlength=size) for r, c, v in sides]
        error = (1 / (1 + np.exp(-(scores[0] + weights[-1]))) - labels) * balance
        apart = COUNTERFACTUAL_WEIGHT * 2 * (scores[0] - scores[1]) / size
        pulls = (error + apart, -apart)
        slope = 1e-4 * weights
        slope[-1] = error.sum()
        for pull, (r, c, v) in zip(pulls, sides, strict=True):
            slope[:-1] += np.bincount(c, weights=pull[r] * v, minlength=width)
        speed = 0.9 * speed + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every document: near 1 for toxic text, near 0 for other text.

    `documents` has doc_id and text, `labelled` doc_id and toxic (0 or 1; rows
    with null are not used). Only the text is read for a score. A null text
    counts as empty and gets the score of a text without telling words. Rows
    come back as often as they went in. Without labels of both kinds every
    score is the share of toxic labels, or 0 without any.
    """
    documents = documents.select("doc_id", "text")
    labelled = labelled.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS).select("doc_id", F.col("toxic").cast("int"))
    training = join_facts(documents, chosen, "inner").select("text", "toxic")
    rows = {row.toxic: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    toxic, other = rows.get(1, 0), rows.get(0, 0)
    if toxic and other:
        kept = telling_features(count_features(training), toxic, other)
        weights = fit(training, kept)
    else:
        kept, weights = np.zeros(0, np.int32), np.array([40.0 if toxic else -40.0])
    by_bucket = np.zeros(BUCKETS)
    by_bucket[kept] = weights[:-1]
    column = np.full(BUCKETS, -1, np.int32)
    column[kept] = np.arange(len(kept))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                features, owner, _ = word_features(texts)
                row, col, value = feature_values(features, owner, column)
                total = np.bincount(row, weights=weights[col] * value, minlength=len(texts)) + weights[-1]
                chance = 1 / (1 + np.exp(-np.clip(total, -40, 40)))
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                found = [ids, pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(found, names=["doc_id", "score", "predicted"])

    return documents.mapInArrow(score, SCORE_SCHEMA)
