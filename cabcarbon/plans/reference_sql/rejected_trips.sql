SELECT cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id, do_location_id,
  total_amount, copies,
  COALESCE(passenger_count = 0, TRUE) AS bad_passengers,
  COALESCE(NOT (trip_distance > 0 AND trip_distance <= 100), TRUE) AS bad_distance,
  COALESCE(secs_crossed > 86400, TRUE) AS bad_duration
FROM groups
WHERE NOT COALESCE(passenger_count <> 0 AND trip_distance > 0 AND trip_distance <= 100 AND secs_crossed <= 86400, FALSE)
