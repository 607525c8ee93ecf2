, period_trips AS (
  SELECT cab_color, COUNT(*) AS trips FROM clean
  WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
  GROUP BY ALL
), exact_totals AS (
  SELECT cab_color, CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) AS kg FROM enriched GROUP BY ALL
), pattern_totals AS (
  SELECT cab_color, CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) AS kg FROM enriched_pattern GROUP BY ALL
), single AS (
  SELECT cab_color, CASE WHEN COUNT(*) = 1 THEN ANY_VALUE(gpm) END AS exact_factor FROM exact GROUP BY ALL
)
SELECT f.cab_color, COALESCE(t.trips, 0) AS trips, s.exact_factor, p.gpm AS pattern_factor,
  COALESCE(e.kg, 0.0) AS exact_total_kg,
  CASE WHEN p.gpm IS NOT NULL THEN COALESCE(pt.kg, 0.0) END AS pattern_total_kg
FROM fleets f
LEFT JOIN period_trips t USING (cab_color)
LEFT JOIN single s USING (cab_color)
LEFT JOIN pattern p USING (cab_color)
LEFT JOIN exact_totals e USING (cab_color)
LEFT JOIN pattern_totals pt USING (cab_color)
