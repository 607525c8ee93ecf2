"""Exact and pattern factor lookups against hand-made lookup tables."""

import math

import pytest
from pyspark.errors import PySparkException

from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.enrichment import enrich_trips, enrich_trips_pattern
from cabcarbon.operators.factors import exact_factor_lookup, factor_averages, pattern_factor_lookup
from cabcarbon.sources.factors import load_emission_factors
from tests.trips import factor_frame, raw_frame

TYPES = [
    ("yellow_taxi", "380"),
    ("green_taxi", "350"),
    ("shuttle_bus", "700"),
]

# lookup rows -> (exact kg values of a 10-mile yellow trip, pattern kg)
CASES = [
    (TYPES, [3.8], 3.8),
    ([("YELLOW_TAXI", "380")], [3.8], 3.8),
    ([("yellow_taxi", "380"), ("yellow_hybrid", "200")], [3.8], 2.9),
    ([("yellow_taxi", "380"), ("Yellow_Taxi", "400")], [3.8, 4.0], 3.9),
    ([("yellow_taxi", None), ("via", "180")], [3.0], 1.8),
    ([("green_taxi", "350")], [3.0], 3.5),
    ([], [3.0], None),
]


@pytest.mark.parametrize("rows,exact,pattern", CASES)
def test_lookup_cases(spark, rows, exact, pattern):
    trip = raw_frame(spark, [("2024-01-07 08:00:00", "2024-01-07 08:30:00", 1, 10.0, 1, 1)])
    lookup = load_emission_factors(factor_frame(spark, rows))
    clean = clean_trips(trip)
    got = sorted(r.trip_co2_kgs for r in enrich_trips(clean, lookup).collect())
    assert all(math.isclose(a, b) for a, b in zip(got, exact)) and len(got) == len(exact)
    pat = enrich_trips_pattern(clean, lookup).collect()
    assert len(pat) == 1
    if pattern is None:
        assert pat[0].trip_co2_kgs is None
    else:
        assert math.isclose(pat[0].trip_co2_kgs, pattern)


def test_exact_lookup_rows(spark):
    lookup = load_emission_factors(factor_frame(spark, [("yellow_taxi", "380"), ("Yellow_Taxi", None), ("green_taxi ", "1")]))
    rows = sorted(tuple(r) for r in exact_factor_lookup(lookup).collect())
    # "green_taxi " has a trailing space and so does not match.
    assert rows == [("green", 300.0, False), ("yellow", 300.0, True), ("yellow", 380.0, True)]


def test_averages_and_pattern(spark):
    lookup = load_emission_factors(
        factor_frame(spark, [("Yellow_Taxi_Hybrid", "200"), ("yellow_taxi", "400"), ("via", None), ("bus", "600")])
    )
    avg = {r.cab_color: (r.matched_mean, r.overall_mean) for r in factor_averages(lookup).collect()}
    assert avg == {"yellow": (300.0, 400.0), "green": (None, 400.0)}
    pat = {r.cab_color: r.co2_grams_per_mile for r in pattern_factor_lookup(lookup).collect()}
    assert pat == {"yellow": 300.0, "green": 400.0}


def test_factor_text_is_parsed_strictly(spark):
    lookup = load_emission_factors(factor_frame(spark, [("a", " 402.5 "), ("b", ""), ("c", None), ("d", "0")]))
    assert sorted((r.vehicle_type, r.co2_grams_per_mile) for r in lookup.collect()) == [
        ("a", 402.5),
        ("b", None),
        ("c", None),
        ("d", 0.0),
    ]
    bad = load_emission_factors(factor_frame(spark, [("a", "about 400")]))
    with pytest.raises(PySparkException):
        bad.collect()


def test_lookup_is_broadcast(spark):
    trip = raw_frame(spark, [("2024-01-07 08:00:00", "2024-01-07 08:30:00", 1, 10.0, 1, 1)])
    lookup = load_emission_factors(factor_frame(spark, TYPES))
    plan = enrich_trips(clean_trips(trip), lookup)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
