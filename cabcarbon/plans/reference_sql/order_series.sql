SELECT taxi_type, month_start, total_co2_kg,
  CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY month_start) AS INTEGER) AS position
FROM monthly
