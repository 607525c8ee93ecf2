"""The fate and features of hand-made edge-case trips, in a UTC and a New York session."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators.cleaning import clean_trips, dedup_trips
from cabcarbon.operators.enrichment import enrich_trips
from cabcarbon.sources.factors import load_emission_factors
from tests.trips import EDGE_TRIPS, factor_frame, raw_frame

# Expected per enriched trip (by its row in EDGE_TRIPS): kg, mph, hour, weekday, ISO week, month.
ENRICHED = {
    0: (38.0, 239.20265780730895, 1, 0, 4, 1),
    1: (3.8, 20.0, 8, 0, 1, 1),
    5: (3.8, 20.0, 11, 1, 2, 1),
    10: (9.12, 1.0, 23, 3, 5, 1),
    12: (1.9, None, 0, 6, 5, 2),
    13: (1.9, None, 1, 6, 5, 2),
    17: (1.9, 10.0, 12, 5, 53, 1),
    18: (1.9, 10.0, 12, 1, 1, 12),
    21: (1.9, 5.0, 1, 0, 10, 3),
}


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_stage_counts(zoned):
    raw = raw_frame(zoned, EDGE_TRIPS)
    lookup = load_emission_factors(factor_frame(zoned, [("yellow_taxi", "380")]))
    assert raw.count() == 22
    assert dedup_trips(raw).count() == 20
    clean = clean_trips(raw)
    assert clean.count() == 11
    enriched = enrich_trips(clean, lookup)
    assert enriched.count() == 9
    total = enriched.agg(F.sum("trip_co2_kgs")).first()[0]
    assert math.isclose(total, 64.22, abs_tol=1e-9)


def test_enriched_features(zoned):
    raw = raw_frame(zoned, EDGE_TRIPS)
    lookup = load_emission_factors(factor_frame(zoned, [("yellow_taxi", "380")]))
    rows = enrich_trips(clean_trips(raw), lookup).collect()
    by_pickup = {(r.pickup_datetime, r.pu_location_id): r for r in rows}
    for index, (kg, mph, hour, dow, week, month) in ENRICHED.items():
        p, _, _, _, zone, _ = EDGE_TRIPS[index]
        r = by_pickup[(dt.datetime.fromisoformat(p), zone)]
        assert math.isclose(r.trip_co2_kgs, kg, abs_tol=1e-9), index
        if mph is None:
            assert r.avg_mph is None, index
        else:
            assert math.isclose(r.avg_mph, mph, rel_tol=1e-12), index
        assert (r.hour_of_day, r.day_of_week, r.week_of_year, r.month_of_year) == (hour, dow, week, month), index


def test_clean_is_idempotent(spark):
    raw = raw_frame(spark, EDGE_TRIPS)
    once = clean_trips(raw)
    twice = clean_trips(once.withColumn("payment_type", F.lit(1)))
    assert sorted(once.collect()) == sorted(twice.collect())
