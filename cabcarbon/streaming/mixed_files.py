"""Following a folder in which trip files of every layout arrive.

A stream of rows needs one schema up front, and trip files have several:
column types change over the years, and some monthly files lack columns.  So
the stream is one of file names.  Each micro-batch groups its files by the
schema in their footers, conforms each group like a batch load does, and
stores the rows in a folder of its own in the raw trip table.

The checkpoint records which files a batch has.  A batch that was cut off is
run again with the same files and replaces its folder whole, so that no row is
lost or stored twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabcarbon.config import FleetSpec
from cabcarbon.schema import RAW_SCHEMA
from cabcarbon.sources.conform import conform_layout
from cabcarbon.sources.trip_files import group_by_schema
from cabcarbon.sources.writers import make_folder

# What Spark tells about a file; only the path is read.
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def store_trip_files(spark: SparkSession, fleet: FleetSpec, paths: list[str], folder: str) -> None:
    """Conform trip files of any layouts to the raw trip columns and replace ``folder`` with their rows."""
    groups = group_by_schema(spark, paths).values()
    frames = [conform_layout(spark.read.parquet(*group), fleet) for group in groups]
    reduce(DataFrame.unionByName, frames).write.mode("overwrite").parquet(folder)


def follow_trip_folder(
    spark: SparkSession,
    fleet: FleetSpec,
    folder: str,
    raw_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Add every trip file that arrives under ``folder`` to the raw trip table at ``raw_path``.

    A column that a file lacks is NULL for that file's rows.  Read the table
    with :func:`read_followed`; several fleets may share it.
    """
    make_folder(spark, raw_path)
    files = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
        .select("path")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        # At most max_files_per_trigger names.
        paths = [r["path"] for r in batch.collect()]
        if paths:
            store_trip_files(batch.sparkSession, fleet, paths, f"{raw_path}/{fleet.name}-{batch_id:09d}")

    writer = files.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_followed(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw trips stored so far."""
    return spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", True).parquet(raw_path)


def followed_stream(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw trip table as a stream of its own, in one schema.

    A batch that had to run again may come twice, so what reads this stream
    has to collapse repeated trips, as the clean trip stream does.
    """
    return spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", True).parquet(raw_path)
