SELECT cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id, do_location_id,
  payment_type, total_amount
FROM raw
WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
  AND trip_distance BETWEEN 0 AND 200 AND passenger_count BETWEEN 0 AND 8
