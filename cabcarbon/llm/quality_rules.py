"""Keep documents that look like trusted text rather than like the raw corpus.

Hashed n-grams are counted over all documents and over the trusted ones. Both
counts make a multinomial, and a document scores the mean log-likelihood ratio
of its n-grams between the two. Plain rules on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.storage import join_facts
from cabcarbon.llm.words import Texts, Words, mixed, split_runs, split_words, text_slices, windows

#: Bytes in an n-gram, and buckets they are hashed to. Short n-grams see marks
#: and letter patterns, which any language's clean text shares, not rare words.
NGRAM_BYTES = 4
BUCKETS = 1 << 15
#: Mean log ratio (natural) below which a document is rejected.
LEAST_SCORE = -0.3
MIN_WORDS = 10
#: Rejected when more than this percentage of words lies in repeated windows.
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS_SCHEMA = "bucket int, trusted long, raw long"
RULES_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of each n-gram of bytes that lies in one text."""
    count = max(0, len(texts.data) - NGRAM_BYTES + 1)
    packed = np.zeros(count, np.uint64)
    for place in range(NGRAM_BYTES):
        packed |= texts.data[place : place + count].astype(np.uint64) << np.uint64(8 * place)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.offsets))
    whole = owner[:count] == owner[len(owner) - count :]
    return (mixed(packed) % np.uint64(BUCKETS)).astype(np.int64)[whole], owner[:count][whole]


def count_ngrams(documents: DataFrame) -> DataFrame:
    """Counts per bucket over all documents and over those whose column `trusted` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            trusted = np.array(batch.column("trusted").fill_null(False), bool)
            for texts in text_slices(batch.column("text")):
                bucket, owner = ngram_buckets(texts)
                totals[1] += np.bincount(bucket, minlength=BUCKETS)
                chosen = trusted[texts.first + owner]
                totals[0] += np.bincount(bucket[chosen], minlength=BUCKETS)
        seen = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(totals[0][seen]), pa.array(totals[1][seen])],
            names=["bucket", "trusted", "raw"],
        )

    counted = documents.select("text", "trusted").mapInArrow(count, COUNTS_SCHEMA)
    return counted.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log of trusted over raw probability for each bucket, add-one smoothed.

    The table has BUCKETS rows at most, whatever the size of the corpus. Without
    trusted text every ratio is 0, so that only the plain rules reject.
    """
    both = np.ones((2, BUCKETS))
    trusted_total = 0
    for row in counts.collect():
        both[:, row.bucket] += (row.trusted, row.raw)
        trusted_total += row.trusted
    if not trusted_total:
        return np.zeros(BUCKETS)
    both /= both.sum(axis=1, keepdims=True)
    return np.log(both[0]) - np.log(both[1])


def repeated_words(words: Words, size: int) -> np.ndarray:
    """How many words of each text lie in windows that the text holds twice or more."""
    first, hashes = windows(words, REPEAT_WINDOW)
    key = mixed(hashes + words.owner[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    ranked = key[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edge, first[twice], 1)
    np.add.at(edge, first[twice] + REPEAT_WINDOW, -1)
    covered = np.cumsum(edge[:-1]) > 0
    return np.bincount(words.owner[covered], minlength=size)


def repeated_lines(texts: Texts, in_word: np.ndarray) -> np.ndarray:
    """How many lines with a word equal an earlier line of their text."""
    lines = split_runs(texts, texts.data != 10)
    before = np.concatenate([[0], np.cumsum(in_word)])
    with_word = before[lines.ends] > before[lines.starts]
    owner, hashes = lines.owner[with_word], lines.hashes[with_word]
    key = mixed(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(key, return_index=True)
    size = len(texts)
    return np.bincount(owner, minlength=size) - np.bincount(owner[first], minlength=size)


def measure(texts: Texts, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """The measures and the verdict on each text."""
    size = len(texts)
    words = split_words(texts)
    in_word = np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(in_word, words.starts, 1)
    np.add.at(in_word, words.ends, -1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
    # Bytes 0x80 to 0xBF continue a character.
    character = in_word & ((texts.data & 0xC0) != 0x80)

    def total(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[texts.offsets])

    n_words = words.counts.astype(np.int64)
    n_repeat = repeated_words(words, size)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    bucket, owner = ngram_buckets(texts)
    sums = np.bincount(owner, weights=ratios[bucket], minlength=size)
    score = sums / np.maximum(np.bincount(owner, minlength=size), 1)
    return {
        "n_words": n_words,
        "word_chars": total(character),
        "n_symbols": total(_SYMBOL[texts.data]),
        "n_dup_lines": repeated_lines(texts, in_word),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & (score >= LEAST_SCORE),
        "score": score,
    }


def learn_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log ratios from all documents and those whose doc_id is in `trusted`."""
    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    return log_ratios(count_ngrams(join_facts(documents.select("doc_id", "text"), marks)))


def judge_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Measure every document and say whether it is kept.

    `documents` has doc_id and text, `trusted` the doc_id of trusted documents;
    other columns are ignored. A null text counts as empty, and a text of under
    ten words is never kept. Rows are judged one by one, so repeated rows come
    back as often as they went in. Without trusted documents only the plain
    rules decide. An empty table gives an empty result.
    """
    ratios = learn_ratios(documents, trusted)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found = measure(texts, ratios)
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], names=["doc_id", *found])

    return documents.select("doc_id", "text").mapInArrow(judge, RULES_SCHEMA)


def keep_good_documents(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that `judge_quality` keeps, with all their columns."""
    ratios, column = learn_ratios(documents, trusted), documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(column)):
                yield batch.slice(texts.first, len(texts)).filter(pa.array(measure(texts, ratios)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
