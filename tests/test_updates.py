"""Stored tables brought up to date equal full runs, also after a stop in the middle; made-up trips."""

import os

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.enrichment import enrich_trips
from cabcarbon.plans import stages, updates
from cabcarbon.sources.factors import load_emission_factors
from cabcarbon.sources.writers import write_clean, write_enriched, write_table
from tests.trips import EDGE_TRIPS, factor_frame, raw_frame

JANUARY, FEBRUARY = ("2024-01-05 10:00:00", "2024-01-05 10:30:00"), ("2024-02-05 10:00:00", "2024-02-05 10:30:00")
MAY = ("2024-05-05 10:00:00", "2024-05-05 10:30:00")
# The file repeats a stored trip, brings late rows, a month of its own and a trip before the study period.
FIRST = [EDGE_TRIPS[1], (*JANUARY, 1, 4.0, None, 1), (*JANUARY, 1, 4.0, None, 1), (*MAY, 1, 2.0, 1, 1), (*MAY, 0, 2.0, 1, 1),
         ("2014-02-05 10:00:00", "2014-02-05 10:30:00", 1, 1.0, 1, 1)]
# Its correction keeps one of them, loses May, and changes February.
SECOND = [(*JANUARY, 1, 4.0, None, 2), (*FEBRUARY, 2, 6.0, 3, 1)]


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.fixture()
def warehouse(spark, scratch):
    warehouse = stages.Warehouse(os.path.join(scratch, "wh"))
    lookup = load_emission_factors(factor_frame(spark, [("yellow_taxi", "380"), ("yellow_taxi", "100")]))
    write_table(raw_frame(spark, EDGE_TRIPS), warehouse.raw)
    write_table(lookup, warehouse.factors)
    clean = clean_trips(warehouse.read_raw(spark))
    write_clean(clean, warehouse.clean)
    write_enriched(enrich_trips(clean, lookup), warehouse.enriched)
    return warehouse


def _check_full_run(spark, warehouse, file_rows):
    raw = raw_frame(spark, EDGE_TRIPS + file_rows)
    assert _rows(warehouse.read_raw(spark)) == _rows(raw)
    assert _rows(warehouse.read_clean(spark).drop("month_start")) == _rows(clean_trips(raw))
    assert _rows(warehouse.enriched_table(spark)) == _rows(enrich_trips(clean_trips(raw), warehouse.read_factors(spark)))


def _files(path):
    return {name: sorted(os.listdir(os.path.join(path, "cab_color=yellow", name))) for name in os.listdir(os.path.join(path, "cab_color=yellow"))}


def test_new_and_corrected_file_equal_full_runs(spark, warehouse):
    before = _files(warehouse.enriched)
    found = {str(r.month_start): r for r in updates.apply_trip_file(spark, warehouse, raw_frame(spark, FIRST), "2024-05").collect()}
    _check_full_run(spark, warehouse, FIRST)
    january, may = found["2024-01-01"], found["2024-05-01"]
    # Two factors match, so every trip has two enriched rows.
    assert (january.trips_added, january.trips_after - january.trips_before) == (2, 2)
    assert (may.trips_before, may.trips_after, may.co2_before_kg) == (0, 2, 0.0)
    after = _files(warehouse.enriched)
    assert {month for month in after if after[month] != before.get(month)} == {"month_start=2024-01-01", "month_start=2024-05-01"}
    assert len(os.listdir(warehouse.reports)) >= 6
    # The same file again changes nothing.
    again = updates.apply_trip_file(spark, warehouse, raw_frame(spark, FIRST), "2024-05").collect()
    assert all(r.trips_before == r.trips_after and not r.trips_added + r.trips_removed for r in again)
    assert _files(warehouse.enriched) == after

    found = {str(r.month_start): r for r in updates.apply_trip_file(spark, warehouse, raw_frame(spark, SECOND), "2024-05").collect()}
    _check_full_run(spark, warehouse, SECOND)
    assert (found["2024-05-01"].trips_removed, found["2024-05-01"].trips_after) == (2, 0)
    assert (found["2024-02-01"].trips_added, found["2024-01-01"].trips_removed) == (2, 0)


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_stopped_update_is_finished_by_the_next_run(spark, warehouse, monkeypatch, stop_at):
    updates.apply_trip_file(spark, warehouse, raw_frame(spark, FIRST), "2024-05")
    replace, calls = updates.replace_months, []

    def stop(df, path):
        calls.append(path)
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        replace(df, path)

    monkeypatch.setattr(updates, "replace_months", stop)
    with pytest.raises(KeyboardInterrupt):
        updates.apply_trip_file(spark, warehouse, raw_frame(spark, SECOND), "2024-05")
    monkeypatch.setattr(updates, "replace_months", replace)
    updates.apply_trip_file(spark, warehouse, raw_frame(spark, SECOND), "2024-05")
    _check_full_run(spark, warehouse, SECOND)


def test_new_factors_touch_only_their_fleet(spark, warehouse):
    trips = raw_frame(spark, EDGE_TRIPS).unionByName(raw_frame(spark, EDGE_TRIPS[:3], "green"))
    clean = clean_trips(trips)
    write_clean(clean, warehouse.clean)
    write_enriched(enrich_trips(clean, warehouse.read_factors(spark)), warehouse.enriched)
    before = _files(warehouse.enriched)
    revised = load_emission_factors(factor_frame(spark, [("yellow_taxi", "100"), ("yellow_taxi", "380"), ("Green_Taxi", "50")]))
    found = {r.cab_color: r for r in updates.apply_factors(spark, warehouse, revised).collect()}
    assert (found["yellow"].changed, found["green"].changed) == (False, True)
    assert found["yellow"].co2_before_kg == found["yellow"].co2_after_kg
    assert found["green"].co2_after_kg == pytest.approx(found["green"].co2_before_kg / 6)
    assert _files(warehouse.enriched) == before
    assert _rows(warehouse.enriched_table(spark)) == _rows(enrich_trips(clean, revised))
    assert not any(r.changed for r in updates.apply_factors(spark, warehouse, revised).collect())
