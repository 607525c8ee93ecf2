"""Laws that tie the queries together, checked over the given tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_PERIOD
from cabcarbon.operators import cleaning, enrichment, profile, quality, reports
from cabcarbon.plans import on_tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_checks_fail_on_raw_and_pass_on_clean(spark, data_dir):
    raw = {(r.cab_color, r.check): r for r in on_tables.check_raw_trips(spark, data_dir).collect()}
    assert raw[("yellow", "duplicates_remaining")].violations > 0
    assert not raw[("yellow", "zero_miles")].passed
    clean = on_tables.check_trip_rules_lazy(spark, data_dir).collect()
    assert len(clean) == 10 and all(r.violations == 0 and r.passed for r in clean)


def test_stage_counts_agree(spark, data_dir):
    counts = _by(on_tables.stage_row_counts(spark, data_dir), "cab_color")
    raw = on_tables.raw_trips(spark, data_dir)
    dedup = _by(cleaning.dedup_trips(raw).groupBy("cab_color").count(), "cab_color")
    dups = _by(quality.duplicate_trip_groups(raw).groupBy("cab_color").agg(F.count("*").alias("n"), F.sum("copies").alias("c")), "cab_color")
    checks = {(r.cab_color, r.check): r.violations for r in quality.trip_checks(raw).collect()}
    rejected = _by(quality.rejected_trips(raw).groupBy("cab_color").agg(F.count("*").alias("n"), F.sum("copies").alias("c")), "cab_color")
    for fleet in ("yellow", "green"):
        c = counts[fleet]
        assert c["raw_rows"] >= c["distinct_rows"] >= c["clean_rows"]
        assert dedup[fleet]["count"] == c["distinct_rows"]
        assert dups[fleet]["n"] == checks[(fleet, "duplicates_remaining")]
        assert c["raw_rows"] - c["distinct_rows"] == dups[fleet]["c"] - dups[fleet]["n"]
        assert rejected[fleet]["n"] + c["clean_rows"] == c["distinct_rows"]


def test_funnel_sums_to_stage_counts(spark, data_dir):
    counts = _by(on_tables.stage_row_counts(spark, data_dir), "cab_color")
    funnel = on_tables.fleet_month_funnel(spark, data_dir).groupBy("cab_color").agg(
        *[F.sum(c).alias(c) for c in ("raw_rows", "distinct_rows", "clean_rows", "enriched_rows")]
    )
    for fleet, row in _by(funnel, "cab_color").items():
        for c in ("raw_rows", "distinct_rows", "clean_rows", "enriched_rows"):
            assert row[c] == counts[fleet][c]


def test_reports_reconcile(spark, data_dir):
    rec = on_tables.report_reconciliation(spark, data_dir).collect()
    assert len(rec) == 2 and all(r.consistent for r in rec)
    assert on_tables.monthly_gap_fill(spark, data_dir).count() == 240
    assert on_tables.monthly_co2_by_fleet_wide(spark, data_dir).count() == 120


def test_default_period_report_equals_hour_report(spark, data_dir):
    a = sorted(map(tuple, on_tables.co2_by_hour(spark, data_dir).collect()))
    b = sorted(
        map(
            tuple,
            on_tables.co2_by_hour_for_period(spark, data_dir, DEFAULT_PERIOD.start, DEFAULT_PERIOD.end).collect(),
        )
    )
    assert a == b


def test_policy_comparison_matches_enriched_totals(spark, data_dir):
    comp = _by(on_tables.factor_policy_comparison(spark, data_dir), "cab_color")
    exact = _by(on_tables.enrich_trips_lazy(spark, data_dir).groupBy("cab_color").agg(F.sum("trip_co2_kgs").alias("kg")), "cab_color")
    for fleet, row in comp.items():
        assert math.isclose(row["exact_total_kg"], exact[fleet]["kg"], rel_tol=1e-9)


def test_approximations_are_close(spark, data_dir):
    raw = on_tables.raw_trips(spark, data_dir)
    est = _by(profile.approx_distinct_trips(raw), "cab_color")
    exact = _by(cleaning.dedup_trips(raw).groupBy("cab_color").count(), "cab_color")
    for fleet, row in est.items():
        assert abs(row["distinct_trips_estimate"] - exact[fleet]["count"]) <= 0.05 * exact[fleet]["count"]
    approx = _by(profile.raw_profile(raw, approximate=True), "cab_color")
    plausible = cleaning.filter_plausible(raw)
    for fleet, row in approx.items():
        miles = plausible.where(F.col("cab_color") == fleet)
        n = miles.count()
        below = miles.where(F.col("trip_distance") < row["med_miles"]).count()
        at_most = miles.where(F.col("trip_distance") <= row["med_miles"]).count()
        middle = n / 2
        assert below - 0.01 * n <= middle <= at_most + 0.01 * n


def test_filters_reach_the_scan_and_no_python_runs(spark, data_dir):
    plan = on_tables.co2_by_hour(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(passenger_count)" in plan or "GreaterThan(trip_distance,0.0)" in plan
    for name in ("rank_buckets", "largest_co2_trip", "stage_row_counts", "check_raw_trips", "monthly_gap_fill"):
        text = getattr(on_tables, name)(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_largest_trip_is_top_per_fleet(spark, data_dir):
    enriched = enrichment.enrich_trips(
        cleaning.clean_trips(on_tables.raw_trips(spark, data_dir)), on_tables.load_emission_factors(spark, data_dir)
    )
    top = _by(reports.largest_co2_trip(enriched), "taxi_type")
    best = _by(enriched.groupBy(F.upper("cab_color").alias("t")).agg(F.max("trip_co2_kgs").alias("m")), "t")
    for fleet, row in top.items():
        assert row["trip_co2_kgs"] == best[fleet]["m"]


def test_only_trips_of_highest_co2_are_ordered(spark):
    # Made-up trips: two of green share the highest CO2, and one has none.
    rows = [("green", 3, 2.0), ("green", 2, 2.0), ("green", 1, 1.0), ("green", 4, None), ("yellow", 5, 0.5)]
    nulls = [f"cast(null as int) {c}" for c in ("pu_location_id", "do_location_id", "total_amount")]
    pickup = "make_timestamp_ntz(2019, 3, day, 8, 0, 0)"
    enriched = spark.createDataFrame(rows, "cab_color string, day int, trip_co2_kgs double").selectExpr(
        "cab_color", "trip_co2_kgs", f"{pickup} pickup_datetime", f"{pickup} dropoff_datetime", "1 passenger_count", "1D trip_distance", *nulls
    )
    top = reports.largest_co2_trip(enriched)
    assert {r.taxi_type: r.pickup_ts.day for r in top.collect()} == {"GREEN": 2, "YELLOW": 5}
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan[plan.index("WindowGroupLimit") :]


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [3.0, 1.0, 2.0, 2.0], [7.0] * 9 + [1.0], list(map(float, range(1001)))])
def test_exact_median_matches_sorting(spark, values):
    rows = [("a", v) for v in values] + [("b", v * 2) for v in values[::2]]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.median for r in profile.exact_median(df, "g", "x", accuracy=100).collect()}
    for g, vals in (("a", values), ("b", [v * 2 for v in values[::2]])):
        s = sorted(vals)
        n = len(s)
        assert got[g] == (s[(n - 1) // 2] + s[n // 2]) / 2


def test_no_python_runs_in_any_lazy_query(spark, data_dir):
    from tests.test_reference_sql import STORING

    lazy = [
        name
        for name in dir(on_tables)
        if not name.startswith("_")
        and callable(getattr(on_tables, name))
        and getattr(getattr(on_tables, name), "__module__", "") == on_tables.__name__
        and name not in STORING
    ]
    assert len(lazy) > 40
    for name in lazy:
        text = getattr(on_tables, name)(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text, name
