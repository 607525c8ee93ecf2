"""Reading monthly trip files from storage, whatever their layouts.

A fleet's files are found under its folders (searched recursively, or given
as globs).  Files of one layout share a footer schema; Spark's schema merge
fails across type changes (``bigint`` against ``double``), so files are
grouped by footer schema and each group is read as one relation.  Each group
is then conformed on its own, and the groups are concatenated by name.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as storage
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import FleetSpec
from cabcarbon.sources.writers import list_files

_log = logging.getLogger(__name__)

# Footers read by one task when many files are grouped by schema.
FOOTERS_PER_TASK = 100
# Footers read at once where only Spark can open the files.
FOOTER_READERS = 16


def _open(path: str) -> tuple[storage.FileSystem, str]:
    return storage.FileSystem.from_uri(quote(path if "://" in path else path.replace("file:/", "file:///", 1), safe="/:"))


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A file's columns as sorted (lower-case name, type) pairs."""
    kind = pa.list_(pa.struct([("name", pa.string()), ("type", pa.string())]))
    for batch in batches:
        columns = []
        for path in batch.column("path").to_pylist():
            files, name = _open(path)
            schema = pq.read_schema(name, filesystem=files)
            columns.append([{"name": n, "type": t} for n, t in sorted((f.name.lower(), str(f.type)) for f in schema)])
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(columns, kind)], names=["path", "columns"])


def _schema_key(spark: SparkSession, path: str) -> tuple:
    schema = spark.read.parquet(path).schema
    return tuple(sorted((f.name.lower(), f.dataType.simpleString()) for f in schema.fields))


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> dict[tuple, list[str]]:
    """Paths grouped by footer schema: (lower-case name, type) pairs of the columns -> files in path order.

    One job reads the footers of all files on the executors.  Storage that
    only Spark can open is read file by file.
    """
    if not paths:
        return {}
    try:
        _open(paths[0])
    except (OSError, pa.ArrowInvalid):
        with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
            keys = list(pool.map(lambda path: _schema_key(spark, path), paths))
        groups: dict[tuple, list[str]] = {}
        for path, key in sorted(zip(paths, keys)):
            groups.setdefault(key, []).append(path)
        return groups
    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(-(-len(paths) // FOOTERS_PER_TASK))
    footers = listed.mapInArrow(_read_footers, "path string, columns array<struct<name:string,type:string>>")
    # One row per layout; the driver listed the files, so it can hold their names.
    found = footers.groupBy("columns").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    return {tuple((c["name"], c["type"]) for c in r["columns"]): r["paths"] for r in sorted(found, key=lambda r: r["paths"])}


def read_trip_folders(
    spark: SparkSession, sources: Sequence[tuple[FleetSpec, str]]
) -> list[tuple[FleetSpec, DataFrame]]:
    """Every Parquet trip file under each fleet's folder, as one relation per file schema.

    A fleet without files is skipped with a warning and loads no rows.
    """
    layouts: list[tuple[FleetSpec, DataFrame]] = []
    for fleet, location in sources:
        paths = list_files(spark, location)
        if not paths:
            _log.warning("no %s trip files under %s; loading nothing for it", fleet.name, location)
            continue
        for group in group_by_schema(spark, paths).values():
            layouts.append((fleet, spark.read.parquet(*group)))
    return layouts
