, types AS (
  SELECT lower(vehicle_type) AS vehicle_type, avg(co2_grams_per_mile) AS grams_per_mile
  FROM factors WHERE vehicle_type IS NOT NULL AND co2_grams_per_mile IS NOT NULL GROUP BY ALL
),
driven AS (
  SELECT upper(cab_color) AS taxi_type, SUM(CAST(trip_distance AS DECIMAL(30, 10))) AS miles FROM features GROUP BY ALL
),
emitted AS (
  SELECT taxi_type, CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) AS current_co2_kg FROM report GROUP BY ALL
)
SELECT taxi_type, vehicle_type, grams_per_mile,
  CAST(miles AS DOUBLE) * grams_per_mile / 1000.0 AS switched_co2_kg, current_co2_kg
FROM types CROSS JOIN driven LEFT JOIN emitted USING (taxi_type)
