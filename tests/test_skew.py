"""Skewed inputs: a lookup too large to broadcast, and one trip holding a third of all rows."""

from pyspark.sql import functions as F

from cabcarbon.operators import cleaning, quality
from cabcarbon.operators.cleaning import clean_trips, dedup_trips
from cabcarbon.operators.joins import join_dimension
from cabcarbon.schema import RAW_COLUMNS


def _trips(spark, n: int):
    """n made-up trips of two fleets; every third row is a copy of one hot trip."""
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    base = F.to_timestamp_ntz(F.lit("2019-05-01 08:00:00"))
    pickup = F.when(hot, base).otherwise(base + F.make_dt_interval(secs=F.col("id").cast("decimal(18,6)")))
    return ids.select(
        F.when(hot | (F.col("id") % 5 != 0), "yellow").otherwise("green").alias("cab_color"),
        pickup.alias("pickup_datetime"),
        (pickup + F.make_dt_interval(mins=F.lit(15))).alias("dropoff_datetime"),
        F.lit(1).alias("passenger_count"),
        F.when(hot, F.lit(2.5)).otherwise((F.col("id") % 97 + 1) / 10.0).alias("trip_distance"),
        F.lit(7).alias("pu_location_id"),
        F.lit(9).alias("do_location_id"),
        (F.col("id") % 4).cast("int").alias("payment_type"),
        F.lit(12.0).alias("total_amount"),
    ).select(*RAW_COLUMNS)


def test_hot_trip_collapses_and_is_counted(spark):
    n = 30_000
    raw = _trips(spark, n)
    distinct = dedup_trips(raw).count()
    assert distinct == n - n // 3 + 1
    groups = quality.duplicate_trip_groups(raw).collect()
    assert len(groups) == 1 and groups[0].copies == n // 3 and groups[0].payment_types == 4
    plan = dedup_trips(raw)._jdf.queryExecution().executedPlan().toString()
    # Partial aggregation before the shuffle collapses the hot trip's copies on the map side.
    assert plan.index("HashAggregate") < plan.index("Exchange") or "partial" in plan.lower()
    assert clean_trips(raw).count() == distinct


def test_trip_checks_group_trips_in_tasks_of_bounded_size(spark):
    n = 3_000
    checked = quality.trip_checks(_trips(spark, n))
    found = {(r.cab_color, r.check): r.violations for r in checked.collect()}
    assert found["yellow", "duplicates_remaining"] == 1 and sum(found.values()) == 1
    # The plan reads from the result down to the trips, which are spread before they are grouped for the first time.
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") < plan.rindex("RebalancePartitions")


def test_stored_trips_are_cleaned_in_tasks_of_bounded_size(spark):
    raw = _trips(spark, 3_000)
    cleaned = cleaning.clean_stored_trips(raw)
    assert _rows(cleaned) == _rows(clean_trips(raw))
    # Rules and columns are applied first, then trips are spread, then grouped.
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") < plan.rindex("RebalancePartitions") < plan.rindex("Filter")


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_salted_join_equals_broadcast_join(spark):
    raw = _trips(spark, 3_000)
    dim = spark.createDataFrame([("yellow", 380.0), ("yellow", 400.0), ("green", 350.0)], "cab_color string, gpm double")
    broadcast = _rows(join_dimension(raw, dim, ["cab_color"]))
    # Keep Spark from broadcasting the small made-up trips, as it would not broadcast real ones.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = join_dimension(raw, dim, ["cab_color"], max_broadcast_rows=0, salt_buckets=16)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" not in plan and "__salt" in plan
        assert _rows(salted) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(broadcast) == raw.where("cab_color = 'yellow'").count() * 2 + raw.where("cab_color = 'green'").count()
