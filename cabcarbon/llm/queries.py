"""Each operator applied to the tables of a data folder, with its results as a table of ids and numbers."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.decontamination import find_leaks
from cabcarbon.llm.hard_negatives import mine_hard_negatives
from cabcarbon.llm.license_scan import scan_licenses, template_table
from cabcarbon.llm.near_duplicates import group_near_duplicates
from cabcarbon.llm.packing import pack_documents
from cabcarbon.llm.personal_data import find_personal_data
from cabcarbon.llm.quality_rules import judge_quality
from cabcarbon.llm.repeated_passages import remove_repeated_passages
from cabcarbon.llm.storage import read_table, stored
from cabcarbon.llm.tensored_duplicates import link_near_duplicates
from cabcarbon.llm.toxicity import score_toxicity
from cabcarbon.llm.url_filter import filter_urls
from cabcarbon.llm.vector_codes import encode_vectors, learn_codebooks
from cabcarbon.llm.vectors import longest, usable, whole_numbers
from cabcarbon.operators.joins import join_dimension

#: Host, path and verdict of each rule on web addresses.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_description(folder: str | None = None) -> str:
    """The tokenizer's JSON description, from a folder that TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def fold(doc_id: str, folds: int) -> Column:
    """A fixed part from 0 to `folds` - 1 for each document."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    return find_personal_data(read_table(spark, data_dir, "documents")).drop("base_spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, so that they can be kept from training."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the address rules allow or block."""
    rules = spark.createDataFrame(list(URL_RULES), "rule_host string, rule_path string, verdict string")
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as tokens, packed into as few training sequences as can be."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_description())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences documents name or carry a notice of."""
    return scan_licenses(read_table(spark, data_dir, "documents"), template_table(spark))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are nearly the same."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels."""
    labelled = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labelled)
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the measures behind it."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return judge_quality(read_table(spark, data_dir, "documents"), trusted)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of documents without passages that occur earlier."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def tensored_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of an earlier one, and which one of each group to keep."""
    groups = link_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, rows of other labels that score just below its positives.

    Every seventh row gets the next label first, as examples of wrong labels.
    """
    vectors = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.select("vec_id", label.alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector in one byte per part, with what that loses of it and of all vectors with its label."""
    vectors = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    vectors = stored(vectors.select("vec_id", "label", whole_numbers(F.col("embedding")).alias("vector")))
    codebooks = learn_codebooks(vectors, longest(vectors))
    # Rows without a label belong together, too.
    label = F.coalesce(F.col("label").cast("string"), F.lit("none"))
    codes = stored(encode_vectors(vectors, codebooks).withColumn("of_label", label))
    codes = join_dimension(codes, codes.groupBy("of_label").agg(F.sum("error").alias("label_error")), ["of_label"])
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    listed = ",".join(str(x) for x in codebooks.ravel()).encode()
    checksum = F.lit(hashlib.sha256(listed).hexdigest()).alias("codebooks_sha256")
    return codes.select("vec_id", F.concat_ws("", digits).alias("code"), "error", "label_error", checksum)
