SELECT upper(cab_color) AS taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start,
  CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) AS total_co2_kg
FROM enriched_pattern WHERE trip_co2_kgs IS NOT NULL GROUP BY ALL
