"""Hourly series, tenths and the audit of monthly totals on made-up trips at borders, with ties and NULLs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.co2_shares import co2_share_by_tenth, trips_per_co2_value
from cabcarbon.operators.enrichment import enrich_trips
from cabcarbon.operators.hourly_series import hourly_emission_series
from cabcarbon.operators.report_audit import co2_report_gaps
from cabcarbon.sources.factors import load_emission_factors
from tests.trips import factor_frame, raw_frame


def _enriched(spark, rows):
    lookup = load_emission_factors(factor_frame(spark, [("yellow_taxi", "1000")]))
    return enrich_trips(clean_trips(raw_frame(spark, rows)), lookup)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_split_at_the_full_hour(spark, zone):
    rows = [
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00", 1, 8.0, 1, 1),  # over a clock change in New York
        ("2024-03-10 04:30:00", "2024-03-10 05:00:00", 1, 1.0, 1, 1),  # ends on the hour
        ("2024-03-10 05:00:00", "2024-03-10 05:00:00", 1, 2.0, 1, 1),  # takes no time
        ("2024-03-10 06:10:00", "2024-03-10 05:50:00", 1, 4.0, 1, 1),  # ends before it starts
        ("2024-12-31 23:59:59.5", "2025-01-01 00:00:00.5", 1, 10.0, 1, 1),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {r.hour_start: (r.co2_kg, r.trips) for r in hourly_emission_series(_enriched(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

    def day(hour):
        return dt.datetime(2024, 3, 10, hour)

    assert found == {
        day(1): (2.0, 1), day(2): (4.0, 1), day(3): (2.0, 1), day(4): (1.0, 1), day(5): (2.0, 1), day(6): (4.0, 1),
        dt.datetime(2024, 12, 31, 23): (5.0, 1), dt.datetime(2025, 1, 1): (5.0, 1),
    }


def _trips(miles):
    return [(f"2024-01-01 {i // 60:02d}:{i % 60:02d}:00", f"2024-01-01 {i // 60:02d}:{i % 60:02d}:30", 1, m, 1, 1) for i, m in enumerate(miles)]


@pytest.mark.parametrize("ranges", [1, 3, 500])
@pytest.mark.parametrize("miles", [[float(m) for m in range(1, 24)], [5.0] * 17 + [1.0] * 6 + [90.0], [3.0, 2.0, 2.0]])
def test_tenths_equal_cutting_a_sorted_list(spark, miles, ranges):
    found = {r.tenth: r for r in co2_share_by_tenth(trips_per_co2_value(_enriched(spark, _trips(miles))), ranges).collect()}
    ordered, start = sorted(miles, reverse=True), 0
    for tenth in range(1, 11):
        size = len(miles) // 10 + (tenth <= len(miles) % 10)
        part, start = ordered[start : start + size], start + size
        if not part:
            assert tenth not in found
            continue
        row = found[tenth]
        assert (row.trips, row.total_co2_kg, row.min_co2_kg) == (size, sum(part), part[-1])
        assert row.co2_share == pytest.approx(sum(part) / sum(miles))


def test_refunds_and_unknown_passengers(spark):
    at = ("2024-01-01 10:00:00", "2024-01-01 10:30:00")
    trip = raw_frame(spark, [(*at, 1, 2.0, None, 1)])  # total 30, no zone
    unknown = raw_frame(spark, [(*at, None, 4.0, 1, 1)])
    lone = raw_frame(spark, [(*at, 1, 8.0, 1, 1)])
    negated = F.col("total_amount") * -1
    rows = [
        trip, trip, trip.withColumn("total_amount", negated), trip.withColumn("total_amount", F.lit(-29.0)),
        lone.withColumn("total_amount", negated), lone.withColumn("total_amount", F.lit(None).cast("double")),
        unknown, unknown.withColumn("total_amount", negated),
        raw_frame(spark, [("2024-02-01 10:00:00", None, None, 4.0, 1, 1)]),  # dropped for its time, too
    ]
    raw = rows[0]
    for more in rows[1:]:
        raw = raw.unionByName(more)
    lookup = load_emission_factors(factor_frame(spark, [("yellow_taxi", "1000"), ("yellow_taxi", "500"), ("yellow_taxi", "500")]))
    # Every trip counts once per matching lookup row: 2 kg a mile in all.
    assert [tuple(r) for r in co2_report_gaps(raw, lookup).collect()] == [
        ("YELLOW", dt.date(2024, 1, 1), 2 * (3 * 2.0 + 2 * 8.0), 1, 4.0, 1, 8.0)
    ]
