"""Streaming trip files through cleaning, enrichment, reports and checks.

Trip files arrive in any order and in any number of micro-batches, with late
rows of any age.  Repeats are collapsed across the whole stream with
``dropDuplicates`` on the full trip key and no watermark: every distinct trip
stays in the state store, because a copy may arrive at any time and must never
be emitted twice.  State lives in the checkpoint, so a restarted query loses
no row and counts none twice.  For large streams use a disk-backed state
store (``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB
provider).  :func:`write_distinct_trips` needs no such state: it compares each
micro-batch with the table of trips that it has written, and other streams can
follow that table.

Reports need no watermark either: they aggregate by fleet and month or hour,
a few hundred groups at most, and are rewritten whole on every micro-batch.

Streaming de-duplication has no map-side step: all copies of a trip in one
micro-batch meet in one task.  Bounding the micro-batch (``maxFilesPerTrigger``
or ``maxBytesPerTrigger``) bounds that task even when one trip holds a third
of the rows.  Trips that are compared with a stored table are aggregated, which
does combine copies on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_PERIOD, DEFAULT_RULES, CleaningRules, FleetSpec, Period
from cabcarbon.functions.numeric import canonical_double, exact_kg
from cabcarbon.functions.time import pickup_month
from cabcarbon.operators.cleaning import boundaries, valid_trip
from cabcarbon.operators.enrichment import enrich_trips
from cabcarbon.operators.quality import CHECKS
from cabcarbon.operators.fleets import per_fleet
from cabcarbon.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, FLEET_TRIP_KEY
from cabcarbon.sources.conform import conform_layout, require_timestamps
from cabcarbon.sources.writers import path_exists


# Tasks that write the trips of one fleet-month in a micro-batch.
FILES_PER_MONTH = 4


@dataclass(frozen=True)
class TripFileSource:
    """A folder of one fleet's trip files of one layout, read as a stream.

    ``glob`` narrows the files picked up in the folder (e.g. ``*.parquet``);
    ``schema`` is the layout's file schema (streams need it up front).
    """

    fleet: FleetSpec
    folder: str
    schema: StructType
    glob: str = "*.parquet"


def trip_stream(
    spark: SparkSession,
    sources: Sequence[TripFileSource],
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """One streaming DataFrame of raw trips from every source, conformed like a batch load.

    A micro-batch takes files of each source up to one of the two limits, and
    at least one file.  A limit in bytes suits files of any size: many small
    ones share a micro-batch, and its tasks.
    """
    streams: list[DataFrame] = []
    for fleet in fleets:
        mine = [s for s in sources if s.fleet.name == fleet.name]
        if not mine:
            continue
        require_timestamps(fleet, [spark.createDataFrame([], s.schema) for s in mine])
        for source in mine:
            reader = spark.readStream.schema(source.schema).option("pathGlobFilter", source.glob)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            if max_bytes_per_trigger:
                reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
            streams.append(conform_layout(reader.parquet(source.folder), fleet))
    if not streams:
        raise ValueError("no trip file sources were given")
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def canonical_trips(raw: DataFrame) -> DataFrame:
    """Trip key columns with one NaN and no negative zero, so state keys compare like batch grouping."""
    return raw.select(
        *[
            canonical_double(F.col(c)).alias(c) if c in ("trip_distance", "total_amount") else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def distinct_trip_stream(raw: DataFrame) -> DataFrame:
    """Each distinct trip once, whenever its first copy arrives."""
    return canonical_trips(raw).dropDuplicates(list(FLEET_TRIP_KEY))


def clean_trip_stream(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Distinct valid trips; the rules run before the state store sees a row."""
    return distinct_trip_stream(raw.where(valid_trip(rules)))


def enriched_trip_stream(
    raw: DataFrame,
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean trips enriched with the exact factor (the lookup is a static, broadcast table)."""
    return enrich_trips(clean_trip_stream(raw, rules), factors, fleets, period)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_trip_table(stream: DataFrame, path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append a trip stream to a Parquet table (exactly once through the sink's commit log)."""
    return _start(stream.writeStream.format("parquet").outputMode("append").option("path", path), checkpoint, available_now)


def _copies_and_known(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Each trip of a micro-batch once, with its ``copies`` there and whether it is ``known`` from the stored trips."""
    rows = batch.select(*FLEET_TRIP_KEY, F.lit(False).alias("known"))
    if stored is not None:
        rows = rows.unionAll(stored.select(*FLEET_TRIP_KEY, F.lit(True).alias("known")))
    trips = rows.groupBy(*FLEET_TRIP_KEY).agg(F.count_if(~F.col("known")).alias("copies"), F.bool_or("known").alias("known"))
    return trips.where("copies > 0")


def write_distinct_trips(trips: DataFrame, path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append each trip of a stream to a Parquet table once, whichever micro-batch holds its first copy.

    ``trips`` has canonical trip columns, repeats included.  The table is the
    memory of what has been seen: a batch that runs again adds only what a
    stopped run left out.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = spark.read.schema(CLEAN_SCHEMA).parquet(path) if path_exists(spark, path) else None
        new = _copies_and_known(batch, stored).where("not known").select(*CLEAN_COLUMNS)
        new.write.mode("append").parquet(path)

    return _start(trips.writeStream.foreachBatch(add), checkpoint, available_now)


def write_enriched_table(
    stream: DataFrame, path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append enriched trips to a table partitioned by fleet and pickup month.

    Each micro-batch is first grouped by fleet-month, so it adds up to
    ``FILES_PER_MONTH`` files per fleet-month it touches instead of one per
    task, and a hot month is written by several tasks.
    """
    staged = stream.withColumn("month_start", pickup_month(F.col("pickup_datetime")))
    writer = (
        staged.repartition("cab_color", "month_start", F.pmod(F.xxhash64("pickup_datetime", "total_amount"), F.lit(FILES_PER_MONTH)))
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("cab_color", "month_start")
        .option("path", path)
    )
    return _start(writer, checkpoint, available_now)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The complete result of every batch replaces the table: replaying a batch is harmless.
        batch.write.mode("overwrite").parquet(path)

    return write


def write_complete_report(
    report: DataFrame, path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep a small aggregate up to date: its complete result replaces ``path`` each micro-batch."""
    writer = report.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(path))
    return _start(writer, checkpoint, available_now)


def monthly_co2_stream(enriched: DataFrame) -> DataFrame:
    """Running monthly CO2 totals per fleet, late trips adding to their own month."""
    trips = enriched.where(F.col("trip_co2_kgs").isNotNull())
    return trips.groupBy(
        F.upper("cab_color").alias("taxi_type"), pickup_month(F.col("pickup_datetime")).alias("month_start")
    ).agg(F.sum(exact_kg(F.col("trip_co2_kgs"))).alias("kg"))


def monthly_co2_result(stored: DataFrame) -> DataFrame:
    return stored.select("taxi_type", "month_start", F.col("kg").cast("double").alias("total_co2_kg"))


def hourly_co2_stream(enriched: DataFrame) -> DataFrame:
    """Running hour-of-day totals per fleet."""
    trips = enriched.where(F.col("trip_co2_kgs").isNotNull())
    return trips.groupBy(F.upper("cab_color").alias("taxi_type"), F.col("hour_of_day").alias("bucket")).agg(
        F.sum(exact_kg(F.col("trip_co2_kgs"))).alias("kg"), F.count(F.lit(1)).alias("trips")
    )


def hourly_co2_result(stored: DataFrame) -> DataFrame:
    return stored.select(
        "taxi_type", "bucket", (F.col("kg").cast("double") / F.col("trips")).alias("avg_co2"), "trips"
    )


# ------------------------------------------------------------ quality checks


def row_check_stream(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Running per-fleet counts of the four row rules (a handful of groups of state)."""
    miles = F.col("trip_distance")
    return raw.groupBy("cab_color").agg(
        F.count_if(F.col("passenger_count") == 0).alias("zero_passengers"),
        F.count_if(miles == 0.0).alias("zero_miles"),
        F.count_if(miles > rules.max_miles).alias("over_100_miles"),
        F.count_if(boundaries() > rules.max_boundaries).alias("over_24_hours"),
    )


def trip_copy_stream(raw: DataFrame) -> DataFrame:
    """Every copy of every trip, in canonical columns, for :func:`write_repeated_trips`."""
    return canonical_trips(raw)


def _record_repeated_trips(path: str, seen: str):
    def record(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again replaces its own folders. A trip touched by several
        # batches is listed by each, and counted once when the table is read.
        spark, own = batch.sparkSession, f"{seen}/batch={batch_id}"
        schema = StructType([*CLEAN_SCHEMA.fields, StructField("batch", LongType())])
        stored = spark.read.schema(schema).parquet(seen).where(F.col("batch") < batch_id) if path_exists(spark, seen) else None
        _copies_and_known(batch, stored).write.mode("overwrite").parquet(own)
        repeated = spark.read.parquet(own).where("known or copies > 1").select(*FLEET_TRIP_KEY)
        repeated.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return record


def write_repeated_trips(copies: DataFrame, path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Record every trip the moment it has a second copy, whichever batches the copies came in.

    The trips seen so far are kept in a table beside the checkpoint's own files.
    """
    writer = copies.writeStream.foreachBatch(_record_repeated_trips(path, f"{checkpoint}/trips"))
    return _start(writer, checkpoint, available_now)


def check_result(
    spark: SparkSession, row_checks: DataFrame, repeated: DataFrame, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS
) -> DataFrame:
    """The five checks per fleet from the stored row counts and repeated trips."""
    dup = repeated.select(*FLEET_TRIP_KEY).distinct().groupBy("cab_color").agg(F.count(F.lit(1)).alias("duplicates_remaining"))
    zero = F.lit(0).cast("long")
    full = per_fleet(spark, row_checks.join(dup, "cab_color", "full"), fleets, defaults={c: zero for c in CHECKS})
    ok = F.lit(True)
    for c in CHECKS:
        ok = ok & (F.col(c) == 0)
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("violations")) for c in CHECKS])
    return full.select("cab_color", ok.alias("passed"), F.inline(rows)).select(
        "cab_color", "check", "violations", "passed"
    )

