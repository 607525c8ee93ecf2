SELECT taxi_type, pu_location_id, hour_of_day,
  CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) / COUNT(*) AS avg_co2, COUNT(*) AS trips
FROM report GROUP BY ALL
