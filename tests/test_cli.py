"""The command-line entry runs every stage over a data folder."""

import os

from cabcarbon.__main__ import main
from cabcarbon.plans import stages


def test_all_stages(spark, data_root, scratch):
    warehouse = os.path.join(scratch, "wh")
    assert main(["all", "--tables", os.path.join(data_root, "sf0.001"), "--warehouse", warehouse]) == 0
    written = sorted(f for f in os.listdir(os.path.join(warehouse, "reports")) if not f.startswith("."))
    assert written == sorted(stages.REPORT_FILES)
    assert main(["rebuild-month", "--warehouse", warehouse, "--fleet", "green", "--year", "2019", "--month", "7"]) == 0
    assert stages.Warehouse(warehouse).enriched_table(spark).count() > 0


def test_stream_step(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    import datetime as dt

    incoming = os.path.join(scratch, "yellow")
    os.makedirs(incoming)
    # Made-up arriving trip file: two copies of one trip and one other trip.
    t0, t1 = dt.datetime(2019, 3, 1, 8), dt.datetime(2019, 3, 1, 8, 20)
    pq.write_table(
        pa.table(
            {
                "tpep_pickup_datetime": [t0, t0, t1],
                "tpep_dropoff_datetime": [t1, t1, t1 + dt.timedelta(minutes=9)],
                "passenger_count": [1, 1, 2],
                "trip_distance": [3.0, 3.0, 1.0],
            }
        ),
        os.path.join(incoming, "yellow_tripdata_2019-03.parquet"),
    )
    factors = os.path.join(scratch, "factors.csv")
    with open(factors, "w") as f:
        f.write("vehicle_type,co2_grams_per_mile\nyellow_taxi,380\n")
    warehouse = os.path.join(scratch, "wh")
    args = ["stream", "--yellow", incoming, "--factors", factors, "--warehouse", warehouse, "--once"]
    assert main(args) == 0
    stored = spark.read.parquet(os.path.join(warehouse, "enriched_trips_stream"))
    assert sorted(r.trip_co2_kgs for r in stored.collect()) == [0.38, 1.14]
