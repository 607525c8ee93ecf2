"""Periods and fleets."""

import datetime as dt

import pytest

from cabcarbon.config import DEFAULT_PERIOD, GREEN, YELLOW, Period


def test_month_periods():
    assert Period.month(2024, 12) == Period(dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    assert Period.month(2024, 2) == Period(dt.date(2024, 2, 1), dt.date(2024, 3, 1))


def test_month_starts_cover_the_period():
    starts = DEFAULT_PERIOD.month_starts()
    assert len(starts) == 120 and starts[0] == dt.date(2015, 1, 1) and starts[-1] == dt.date(2024, 12, 1)
    assert Period.of("2019-01-15", "2019-03-01").month_starts() == [dt.date(2019, 1, 1), dt.date(2019, 2, 1)]
    assert Period.of("2019-01-15", "2019-01-15").month_starts() == []


def test_period_end_before_start_fails():
    with pytest.raises(ValueError):
        Period.of("2020-01-02", "2020-01-01")


def test_fleet_names():
    assert (YELLOW.factor_key, YELLOW.report_name) == ("yellow_taxi", "YELLOW")
    assert GREEN.pickup_column == "lpep_pickup_datetime"


def test_gap_fill_of_an_empty_period_has_no_rows(spark):
    from cabcarbon.operators.reports import monthly_gap_fill
    from cabcarbon.schema import MONTHLY_SCHEMA

    empty = spark.createDataFrame([], MONTHLY_SCHEMA)
    assert monthly_gap_fill(empty, period=Period.of("2019-01-15", "2019-01-15")).count() == 0
    assert monthly_gap_fill(empty, period=Period.of("2019-01-15", "2019-03-01")).count() == 4
