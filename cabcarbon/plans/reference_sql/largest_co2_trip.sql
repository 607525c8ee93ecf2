SELECT taxi_type, pickup_datetime AS pickup_ts, dropoff_datetime AS dropoff_ts, trip_distance,
  COALESCE(passenger_count, 0) AS passenger_count, trip_co2_kgs, avg_mph
FROM report
QUALIFY row_number() OVER (
  PARTITION BY taxi_type
  ORDER BY trip_co2_kgs DESC, pickup_datetime ASC NULLS LAST, dropoff_datetime ASC NULLS LAST,
    passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, pu_location_id ASC NULLS LAST,
    do_location_id ASC NULLS LAST, total_amount ASC NULLS LAST) = 1
