SELECT taxi_type, CAST(year(pickup_datetime) AS INTEGER) AS year,
  CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) AS total_co2_kg
FROM report GROUP BY ALL
