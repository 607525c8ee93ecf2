SELECT cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id, do_location_id,
  payment_type, total_amount
FROM raw
