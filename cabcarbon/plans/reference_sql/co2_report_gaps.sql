, audited AS (
  SELECT a.*, b.cab_color IS NOT NULL AS refund,
    passenger_count IS NULL AND trip_distance > 0 AND trip_distance <= 100 AND secs_crossed <= 86400 AS unknown,
    COALESCE(passenger_count <> 0 AND trip_distance > 0 AND trip_distance <= 100 AND secs_crossed <= 86400, false) AS kept,
    (SELECT SUM(CAST(ROUND(a.trip_distance * x.gpm / 1000.0, 6) AS DECIMAL(24, 6))) FROM exact x
      WHERE x.cab_color = a.cab_color AND a.trip_distance > 0 AND a.trip_distance <= 100) AS kg
  FROM groups a LEFT JOIN (
    SELECT cab_color, hash(pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id, do_location_id) AS others,
      total_amount FROM groups WHERE total_amount > 0
  ) b ON a.total_amount < 0 AND b.total_amount = -a.total_amount AND b.cab_color = a.cab_color AND b.others =
    hash(a.pickup_datetime, a.dropoff_datetime, a.passenger_count, a.trip_distance, a.pu_location_id, a.do_location_id)
  WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
)
SELECT upper(cab_color) AS taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start,
  CAST(COALESCE(SUM(kg) FILTER (kept), 0) AS DOUBLE) AS reported_co2_kg,
  COUNT(*) FILTER (kept AND refund) AS refund_trips,
  CAST(COALESCE(SUM(kg) FILTER (kept AND refund), 0) AS DOUBLE) AS refund_co2_kg,
  COUNT(*) FILTER (unknown AND NOT refund) AS missing_trips,
  CAST(COALESCE(SUM(kg) FILTER (unknown AND NOT refund), 0) AS DOUBLE) AS missing_co2_kg
FROM audited GROUP BY ALL
HAVING COUNT(*) FILTER (kept OR (unknown AND NOT refund)) > 0
