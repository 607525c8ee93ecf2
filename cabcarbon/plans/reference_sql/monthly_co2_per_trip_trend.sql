SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, COUNT(*) AS trips,
  CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) AS total_co2_kg,
  CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) / COUNT(*) AS avg_co2,
  avg(trip_distance) AS avg_miles, avg(avg_mph) AS avg_mph
FROM report GROUP BY ALL
