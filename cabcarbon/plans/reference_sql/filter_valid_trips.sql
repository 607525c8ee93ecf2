SELECT cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id, do_location_id,
  payment_type, total_amount
FROM boundaries
WHERE passenger_count <> 0 AND trip_distance > 0 AND trip_distance <= 100 AND secs_crossed <= 86400
