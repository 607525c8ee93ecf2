"""Expressions checked against plain Python on generated values."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cabcarbon.functions.numeric import round_half_even_int, round_to_micro
from cabcarbon.functions.time import calendar_features, elapsed_seconds, pickup_month, second_boundaries
from cabcarbon.sources.factors import read_emission_factor_csv

EPOCH = dt.datetime(1970, 1, 1)
times = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2090, 12, 31))


def _micros(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(times, times), min_size=1, max_size=40))
def test_time_arithmetic(spark, pairs):
    df = spark.createDataFrame([(a.isoformat(), b.isoformat()) for a, b in pairs], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    out = df.select(
        "a",
        "b",
        second_boundaries(F.col("a"), F.col("b")).alias("crossed"),
        elapsed_seconds(F.col("a"), F.col("b")).alias("elapsed"),
        pickup_month(F.col("a")).alias("month"),
        *[c.alias(n) for n, c in calendar_features(F.col("a")).items()],
    ).collect()
    for r in out:
        a, b = r.a, r.b
        assert r.crossed == _micros(b) // 1_000_000 - _micros(a) // 1_000_000
        assert r.elapsed == (_micros(b) - _micros(a)) / 1e6
        assert r.month == dt.date(a.year, a.month, 1)
        assert r.hour_of_day == a.hour
        assert r.day_of_week == (a.isoweekday() % 7)
        assert r.week_of_year == a.isocalendar()[1]
        assert r.month_of_year == a.month


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_half_even_and_micro_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select(
        "x",
        round_half_even_int(F.col("x"), DoubleType()).alias("i"),
        round_to_micro(F.col("x")).alias("r"),
    ).collect()
    for r in out:
        assert r.i == round(r.x)  # Python rounds half to even
        # x * 10**6 rounded half away from zero on its exact binary value, then scaled back.
        nearest = Decimal(r.x * 1e6).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert r.r == float(nearest) / 1e6


def test_half_even_edges(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (1.7,), (-0.5,), (float("nan"),), (1e20,)], "x double")
    got = [r.i for r in df.select(round_half_even_int(F.col("x"), DoubleType()).alias("i")).collect()]
    assert got == [0, 2, 2, 2, 0, None, None]


def test_factor_csv(spark, scratch):
    path = os.path.join(scratch, "vehicle_emissions.csv")
    # A made-up lookup file with a padded type, a padded factor and an empty factor.
    with open(path, "w") as f:
        f.write("vehicle_type,fuel_type,mpg_city,mpg_highway,co2_grams_per_mile,vehicle_year_avg\n")
        f.write("yellow_taxi,gasoline,24,31,380,2017\n")
        f.write("livery_sedan , gasoline,23,30, 402.5 ,2014\n")
        f.write("wheelchair_van,gasoline,15,20,,2015\n")
    rows = sorted(tuple(r) for r in read_emission_factor_csv(spark, path).collect())
    assert rows == [("livery_sedan ", 402.5), ("wheelchair_van", None), ("yellow_taxi", 380.0)]


def test_cluster_settings_scale_with_input():
    from cabcarbon.plans.tuning import cluster_settings

    small = cluster_settings(10 * 1024**2, 8)
    big = cluster_settings(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) % 8000 == 0
    assert int(big["spark.sql.shuffle.partitions"]) * 256 * 1024**2 >= 100 * 1024**4
