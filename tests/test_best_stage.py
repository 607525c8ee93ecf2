"""Reports from the most advanced stage each fleet has, deriving what a stage lacks."""

from pyspark.sql import functions as F

from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.enrichment import enrich_trips
from cabcarbon.plans.best_stage import best_stage_trips, derive_report_columns
from cabcarbon.sources.factors import load_emission_factors
from cabcarbon.schema import ENRICHED_COLUMNS
from tests.trips import EDGE_TRIPS, factor_frame, raw_frame


def test_derives_missing_columns_and_skips_stages_without_co2(spark):
    lookup = load_emission_factors(factor_frame(spark, [("yellow_taxi", "380"), ("green_taxi", "350")]))
    yellow = clean_trips(raw_frame(spark, EDGE_TRIPS, "yellow"))
    green = clean_trips(raw_frame(spark, EDGE_TRIPS, "green"))
    full = enrich_trips(yellow, lookup)
    # A partly enriched yellow table: CO2 only, timestamps under the fleet's own names.
    partial = full.select(
        "cab_color",
        F.col("pickup_datetime").alias("tpep_pickup_datetime"),
        F.col("dropoff_datetime").alias("tpep_dropoff_datetime"),
        "passenger_count",
        "trip_distance",
        "pu_location_id",
        "do_location_id",
        "total_amount",
        "trip_co2_kgs",
    )
    derived = derive_report_columns(partial)
    assert sorted(map(tuple, derived.select(*ENRICHED_COLUMNS).collect()), key=str) == sorted(
        map(tuple, full.select(*ENRICHED_COLUMNS).collect()), key=str
    )
    assert derive_report_columns(green) is None
    picked = best_stage_trips(spark, [partial, green])
    assert {r.cab_color for r in picked.collect()} == {"yellow"}
    assert picked.count() == full.count()
