"""Turn a corpus into training sequences, stage by stage.

Every stage works on all documents that the one before it kept. Run it with
`run(spark, data_dir)`, where the folder holds the tables documents, labels and
benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.decontamination import find_leaks
from cabcarbon.llm.near_duplicates import keep_one_of_each_group
from cabcarbon.llm.packing import pack_documents
from cabcarbon.llm.personal_data import redact_personal_data
from cabcarbon.llm.quality_rules import keep_good_documents
from cabcarbon.llm.queries import tokenizer_description
from cabcarbon.llm.storage import join_facts, read_table, stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not look like trusted text."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels").where("quality = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; short phrases that are items by chance do not count."""
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark")).where("not short_item")
    leaks = stored(found.select("doc_id").distinct())
    return join_facts(docs, leaks, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by what they are."""
    return redact_personal_data(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return pack_documents(docs, tokenizer_description())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
