SELECT taxi_type, pu_location_id, do_location_id, COUNT(*) AS trips,
  CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) AS total_co2_kg,
  CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) / COUNT(*) AS avg_co2
FROM report GROUP BY ALL
