, earlier AS (
  SELECT f.cab_color, COALESCE(e.co2_grams_per_mile, 300.0) AS gpm
  FROM fleets f LEFT JOIN factors e ON lower(e.vehicle_type) = f.cab_color || '_taxi' AND lower(e.vehicle_type) <> 'green_taxi'
),
listed AS (
  SELECT cab_color,
    (SELECT list(gpm ORDER BY gpm) FROM earlier e WHERE e.cab_color = f.cab_color)
      <> (SELECT list(gpm ORDER BY gpm) FROM exact e WHERE e.cab_color = f.cab_color) AS changed
  FROM fleets f
),
before AS (
  SELECT cab_color, COUNT(*) AS n, SUM(CAST(ROUND(trip_distance * gpm / 1000.0, 6) AS DECIMAL(24, 6))) AS kg
  FROM features JOIN earlier USING (cab_color) GROUP BY ALL
),
afterwards AS (
  SELECT cab_color, COUNT(*) AS n, SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS kg FROM enriched GROUP BY ALL
)
SELECT cab_color, changed, COALESCE(b.n, 0) AS rows_before, COALESCE(a.n, 0) AS rows_after,
  CAST(COALESCE(b.kg, 0) AS DOUBLE) AS co2_before_kg, CAST(COALESCE(a.kg, 0) AS DOUBLE) AS co2_after_kg
FROM listed LEFT JOIN before b USING (cab_color) LEFT JOIN afterwards a USING (cab_color)
