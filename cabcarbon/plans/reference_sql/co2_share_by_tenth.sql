, tenths AS (
  SELECT taxi_type, CAST(trip_co2_kgs AS DECIMAL(24, 6)) AS kg, trip_co2_kgs,
    ntile(10) OVER (PARTITION BY taxi_type ORDER BY trip_co2_kgs DESC) AS tenth,
    SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) OVER (PARTITION BY taxi_type) AS fleet_kg
  FROM report
)
SELECT taxi_type, CAST(tenth AS INTEGER) AS tenth, COUNT(*) AS trips, CAST(SUM(kg) AS DOUBLE) AS total_co2_kg,
  CASE WHEN ANY_VALUE(fleet_kg) <> 0 THEN CAST(SUM(kg) AS DOUBLE) / CAST(ANY_VALUE(fleet_kg) AS DOUBLE) END AS co2_share,
  MIN(trip_co2_kgs) AS min_co2_kg
FROM tenths GROUP BY taxi_type, tenth
