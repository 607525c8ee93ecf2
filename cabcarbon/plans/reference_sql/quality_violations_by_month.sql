SELECT cab_color, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, COUNT(*) AS raw_rows,
  COUNT(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
  COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
  COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_miles,
  COUNT(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0 OR trip_distance > 100)
    AS bad_miles,
  COUNT(*) FILTER (WHERE secs_crossed > 86400) AS over_24_hours,
  COUNT(*) FILTER (WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS null_times
FROM boundaries GROUP BY ALL
