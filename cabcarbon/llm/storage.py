"""Tables kept between steps, and joins of texts with small tables about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cabcarbon.plans.workspace import run_dir

#: Tables up to this size are sent whole to every executor; each number counts for 8 bytes, and each row for 8 more.
MAX_BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(frame: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, so that a lost executor costs no earlier step."""
    path = run_dir(frame.sparkSession, "corpus")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def for_join(facts: DataFrame) -> DataFrame:
    """Send a table of up to MAX_BROADCAST_BYTES to every executor when it is joined; a larger one is shuffled.

    It may hold numbers, texts and lists of numbers, and should be cheap to read.
    """
    size = F.lit(8 * (1 + len(facts.columns)))
    for field in facts.schema:
        if isinstance(field.dataType, ArrayType):
            size += 8 * F.greatest(F.size(field.name), F.lit(0)).cast("long")
        elif isinstance(field.dataType, StringType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    total = facts.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(facts) if total <= MAX_BROADCAST_BYTES else facts.hint("merge")


def join_facts(documents: DataFrame, facts: DataFrame, how: str = "left") -> DataFrame:
    """Join texts with a table of numbers, or lists of numbers, per doc_id."""
    return documents.join(for_join(facts), "doc_id", how)
