, earlier AS (
  SELECT DISTINCT cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id,
    do_location_id, total_amount, true AS stored
  FROM raw WHERE source_file NOT IN ('yellow_tripdata_2024-12.parquet', 'green_tripdata_2024-12.parquet')
),
marked AS (
  SELECT r.cab_color, CAST(date_trunc('month', r.pickup_datetime) AS DATE) AS month_start,
    CAST(r.trip_co2_kgs AS DECIMAL(24, 6)) AS kg, e.stored
  FROM enriched r LEFT JOIN earlier e
    ON r.cab_color = e.cab_color AND r.pickup_datetime = e.pickup_datetime AND r.dropoff_datetime = e.dropoff_datetime
    AND r.passenger_count = e.passenger_count AND r.trip_distance = e.trip_distance
    AND r.pu_location_id IS NOT DISTINCT FROM e.pu_location_id AND r.do_location_id IS NOT DISTINCT FROM e.do_location_id
    AND r.total_amount IS NOT DISTINCT FROM e.total_amount
)
SELECT cab_color, month_start, COUNT(stored) AS trips_before, COUNT(*) AS trips_after,
  CAST(COALESCE(SUM(kg) FILTER (stored), 0) AS DOUBLE) AS co2_before_kg, CAST(COALESCE(SUM(kg), 0) AS DOUBLE) AS co2_after_kg
FROM marked GROUP BY ALL
