"""Writing stage tables and report files.

* Stage tables are written as a full refresh: a rerun replaces the table, so
  rows never accumulate.
* The enriched table is partitioned by fleet and pickup month.  Before the
  write, rows are rebalanced on the fleet and the month: adaptive execution
  splits a large month into tasks of the advisory partition size and merges
  small months, so each task writes one or a few partition folders and no
  task holds a whole hot month.
* One fleet-month can be rebuilt by overwriting exactly its partition folder,
  which also empties a month that no longer has trips.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cabcarbon.functions.time import pickup_month
from cabcarbon.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, ENRICHED_COLUMNS, ENRICHED_SCHEMA

def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (Parquet)."""
    df.write.mode("overwrite").parquet(path)


def partition_path(path: str, fleet: str, month_start) -> str:
    return f"{path}/cab_color={fleet}/month_start={month_start.isoformat()}"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", pickup_month(F.col("pickup_datetime")))


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rows grouped by fleet-month for a partitioned write, hot months split by adaptive execution."""
    return df.hint("rebalance", "cab_color", "month_start")


def write_enriched(df: DataFrame, path: str) -> None:
    """Replace the whole enriched table, partitioned by ``cab_color`` and ``month_start``.

    Static overwrite: partitions absent from ``df`` are removed too, so the
    stored table always equals one full run.
    """
    staged = _with_month(df.select(*ENRICHED_COLUMNS))
    (
        rebalance_by_month(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("cab_color", "month_start")
        .parquet(path)
    )
    if not _has_partition_folders(df.sparkSession, path):
        # No trip qualified: leave a schema-only file so the table still has its columns.
        df.sparkSession.createDataFrame([], stored_enriched_schema()).write.mode("append").parquet(path)


def write_clean(df: DataFrame, path: str) -> None:
    """Replace the clean trip table, partitioned by ``cab_color`` and pickup ``month_start``.

    Jobs that work a month or a year at a time then read only those folders.
    """
    staged = _with_month(df.select(*CLEAN_COLUMNS))
    (
        rebalance_by_month(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("cab_color", "month_start")
        .parquet(path)
    )
    if not _has_partition_folders(df.sparkSession, path):
        # No trip is clean: leave a schema-only file so the table still has its columns.
        df.sparkSession.createDataFrame([], _stored_schema(CLEAN_SCHEMA)).write.mode("append").parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean trips in canonical column order, plus the ``month_start`` partition column."""
    stored = spark.read.schema(_stored_schema(CLEAN_SCHEMA)).option("basePath", path).parquet(path)
    return stored.select(*CLEAN_COLUMNS, "month_start")


def replace_months(df: DataFrame, path: str) -> None:
    """Replace the fleet-month folders that ``df`` has rows of, and no others.

    ``df`` has ``cab_color`` and ``month_start`` and must not read from ``path``.
    """
    (
        rebalance_by_month(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cab_color", "month_start")
        .parquet(path)
    )


def write_enriched_partition(df: DataFrame, path: str, fleet: str, month_start) -> None:
    """Overwrite one fleet-month partition folder with ``df`` (which may be empty)."""
    data_columns = [c for c in ENRICHED_COLUMNS if c != "cab_color"]
    df.select(*data_columns).write.mode("overwrite").parquet(partition_path(path, fleet, month_start))


def _stored_schema(schema: StructType) -> StructType:
    """A table's schema as stored partitioned: data columns, then ``cab_color`` and ``month_start``."""
    fields = [f for f in schema.fields if f.name != "cab_color"]
    return StructType(fields + [schema["cab_color"], StructField("month_start", DateType(), True)])


def stored_enriched_schema() -> StructType:
    return _stored_schema(ENRICHED_SCHEMA)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The stored enriched table with its columns in canonical order.

    Filters on ``cab_color`` or ``month_start`` prune partition folders.
    """
    stored = spark.read.schema(stored_enriched_schema()).option("basePath", path).parquet(path)
    return stored.select(*ENRICHED_COLUMNS, "month_start")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _ntz_text(col: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, with microseconds only when it has some."""
    # A cast keeps the wall-clock time; formatting functions would go through the session's zone.
    text = col.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def write_single_csv(df: DataFrame, folder: str, file_name: str, order: Sequence[Column], columns: Sequence[str]) -> int:
    """Write ``columns`` of ``df`` as one headed CSV file ``folder/file_name``, rows in ``order``.

    Spark writes a folder of part files; the report is staged in a folder of
    its own, its one part file is copied over the final name (replacing an
    older file whole) and the staging folder this call made is removed.  Reports are small
    aggregates, so one task writes each; a shuffle before it leaves the work of
    making the rows to as many tasks as it had.  The rows are counted while they are
    written; a report without rows gets no file, and one of an earlier run is
    replaced by its header alone.  Returns the data rows.
    """
    spark = df.sparkSession
    types = dict(df.dtypes)
    out = [_ntz_text(F.col(c)).alias(c) if types[c] == "timestamp_ntz" else F.col(c) for c in columns]
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:12]}"
    seen = Observation()
    counted = df.repartition(1).sortWithinPartitions(*order).select(*out).observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.option("header", True).csv(staging)
    rows = int(seen.get["rows"])
    fs, staged = _hadoop_fs(spark, staging)
    if rows == 0:
        fs.delete(staged, True)
        target_fs, target = _hadoop_fs(spark, f"{folder}/{file_name}")
        if target_fs.exists(target):
            stream = target_fs.create(target, True)
            stream.write(bytearray((",".join(columns) + "\n").encode()))
            stream.close()
        return 0
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target_fs, target = _hadoop_fs(spark, f"{folder}/{file_name}")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # Copy over any earlier report (overwrite), dropping the staged part file, then the staging folder.
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], target_fs, target, True, True, conf):
        raise RuntimeError(f"could not move the report to {folder}/{file_name}")
    fs.delete(staged, True)
    return rows


def list_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[str]:
    """Files under ``path`` (a file, a folder searched recursively, or a glob) ending in ``suffix``."""
    fs, hpath = _hadoop_fs(spark, path)
    statuses = fs.globStatus(hpath) or []
    found: list[str] = []
    for status in statuses:
        if status.isFile():
            if status.getPath().getName().endswith(suffix):
                found.append(status.getPath().toString())
            continue
        files = fs.listFiles(status.getPath(), True)
        while files.hasNext():
            f = files.next().getPath()
            if f.getName().endswith(suffix) and not f.getName().startswith(("_", ".")):
                found.append(f.toString())
    return sorted(found)


def _has_partition_folders(spark: SparkSession, path: str) -> bool:
    """Whether the table's top level holds any ``cab_color=`` folder (no recursive listing)."""
    fs, hpath = _hadoop_fs(spark, path)
    return any(s.isDirectory() and s.getPath().getName().startswith("cab_color=") for s in fs.listStatus(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _hadoop_fs(spark, path)
    fs.mkdirs(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))
