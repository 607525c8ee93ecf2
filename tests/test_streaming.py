"""Streams of trip files arriving over several batches and across a restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from cabcarbon.config import YELLOW
from cabcarbon.operators import cleaning, quality, reports
from cabcarbon.operators.enrichment import enrich_trips
from cabcarbon.sources.conform import conform_trips
from cabcarbon.sources.factors import load_emission_factors
from cabcarbon.streaming import trips as st_trips
from tests.trips import factor_frame

T = dt.datetime


def _file(folder, name, rows):
    cols = list(zip(*rows))
    pq.write_table(
        pa.table(
            {
                "tpep_pickup_datetime": pa.array(cols[0], pa.timestamp("us")),
                "tpep_dropoff_datetime": pa.array(cols[1], pa.timestamp("us")),
                "passenger_count": pa.array(cols[2], pa.float64()),
                "trip_distance": pa.array(cols[3], pa.float64()),
                "total_amount": pa.array(cols[4], pa.float64()),
            }
        ),
        os.path.join(folder, name),
    )


# Made-up trips for the tests: repeats within and across files, a late 2015 trip, NaN and -0.0 values.
A = (T(2019, 3, 1, 8), T(2019, 3, 1, 8, 20), 1.0, 3.0, 12.5)
B = (T(2019, 3, 2, 9), T(2019, 3, 2, 9, 10), 2.0, 1.0, 8.0)
LATE = (T(2015, 6, 1, 7), T(2015, 6, 1, 7, 30), 1.0, 7.0, 20.0)
ZERO = (T(2019, 3, 3, 9), T(2019, 3, 3, 9, 10), 0.0, 0.0, float("nan"))
NAN_TRIP = (T(2019, 3, 4, 9), T(2019, 3, 4, 9, 10), 1.0, float("nan"), -0.0)

BATCHES = [
    [("yellow_tripdata_2019-03.parquet", [A, A, B, ZERO, NAN_TRIP])],
    [("yellow_tripdata_2019-04.parquet", [A, LATE, NAN_TRIP]), ("yellow_tripdata_2019-05.parquet", [B, ZERO])],
    [("yellow_tripdata_2019-06.parquet", [LATE, LATE])],
]


def _source(spark, folder):
    schema = spark.read.parquet(os.path.join(folder, "*.parquet")).schema
    return [st_trips.TripFileSource(YELLOW, folder, schema)]


def _run_batches(spark, scratch, build, sink, result):
    """Add files batch by batch; restart the query from its checkpoint after each batch."""
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for batch in BATCHES:
        for name, rows in batch:
            _file(folder, name, rows)
        raw = st_trips.trip_stream(spark, _source(spark, folder), max_files_per_trigger=1)
        sink(build(raw), out, checkpoint).awaitTermination()
    batch_raw = conform_trips([(YELLOW, spark.read.parquet(folder))])
    return result(spark.read.parquet(out)), batch_raw


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b):
    # Rows compared through their text, so that NaN equals NaN.
    assert sorted(map(_key, a.collect())) == sorted(map(_key, b.collect()))


def test_stream_dedup_equals_batch(spark, scratch):
    got, raw = _run_batches(spark, scratch, st_trips.distinct_trip_stream, st_trips.write_trip_table, lambda df: df)
    _same(got, cleaning.dedup_trips(raw))


def test_stream_clean_equals_batch(spark, scratch):
    got, raw = _run_batches(spark, scratch, st_trips.clean_trip_stream, st_trips.write_trip_table, lambda df: df)
    _same(got, cleaning.clean_trips(raw))


def test_distinct_trips_are_stored_without_state(spark, scratch):
    queries = []

    def sink(*args):
        queries.append(st_trips.write_distinct_trips(*args))
        return queries[-1]

    got, raw = _run_batches(spark, scratch, st_trips.canonical_trips, sink, lambda df: df)
    _same(got, cleaning.dedup_trips(raw))
    assert all(not progress["stateOperators"] for query in queries for progress in query.recentProgress)


def test_stream_monthly_totals_equal_batch(spark, scratch):
    lookup = load_emission_factors(factor_frame(spark, [("yellow_taxi", "380")]))
    got, raw = _run_batches(
        spark,
        scratch,
        lambda raw: st_trips.monthly_co2_stream(st_trips.enriched_trip_stream(raw, lookup)),
        st_trips.write_complete_report,
        st_trips.monthly_co2_result,
    )
    _same(got, reports.co2_monthly_totals(enrich_trips(cleaning.clean_trips(raw), lookup)))


def test_stream_checks_equal_batch(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    root = os.path.join(scratch, "checks")
    for batch in BATCHES:
        for name, rows in batch:
            _file(folder, name, rows)
        raw = st_trips.trip_stream(spark, _source(spark, folder), max_files_per_trigger=1)
        st_trips.write_complete_report(st_trips.row_check_stream(raw), f"{root}/rows", f"{root}/cp_rows").awaitTermination()
        st_trips.write_repeated_trips(st_trips.trip_copy_stream(raw), f"{root}/rep", f"{root}/cp_rep").awaitTermination()
    got = st_trips.check_result(spark, spark.read.parquet(f"{root}/rows"), spark.read.parquet(f"{root}/rep"))
    batch_raw = conform_trips([(YELLOW, spark.read.parquet(folder))])
    _same(got, quality.trip_checks(batch_raw))


POOL = [A, B, LATE, ZERO, NAN_TRIP, (T(2020, 4, 1, 8), T(2020, 4, 1, 8, 5), 3.0, 0.5, 6.0)]


@settings(max_examples=3, deadline=None)
@given(
    rows=st.lists(st.sampled_from(range(len(POOL))), min_size=1, max_size=12),
    cuts=st.lists(st.integers(min_value=1, max_value=4), min_size=1, max_size=4),
    per_trigger=st.integers(min_value=1, max_value=3),
)
def test_any_arrival_gives_the_batch_result(spark, tmp_path_factory, rows, cuts, per_trigger):
    root = str(tmp_path_factory.mktemp("arrival"))
    folder, out, checkpoint = os.path.join(root, "in"), os.path.join(root, "out"), os.path.join(root, "cp")
    os.makedirs(folder)
    # Split the made-up rows into files of the drawn sizes; files arrive one group per run.
    files, start = [], 0
    for size in cuts * 4:
        if start >= len(rows):
            break
        files.append([POOL[i] for i in rows[start : start + size]])
        start += size
    if start < len(rows):
        files.append([POOL[i] for i in rows[start:]])
    for n, group in enumerate(files):
        _file(folder, f"yellow_tripdata_part-{n:03d}.parquet", group)
        raw = st_trips.trip_stream(spark, _source(spark, folder), max_files_per_trigger=per_trigger)
        st_trips.write_trip_table(st_trips.clean_trip_stream(raw), out, checkpoint).awaitTermination()
    batch_raw = conform_trips([(YELLOW, spark.read.parquet(folder))])
    _same(spark.read.parquet(out), cleaning.clean_trips(batch_raw))
