, months AS (
  SELECT g.cab_color, CAST(date_trunc('month', g.pickup_datetime) AS DATE) AS month_start, g.copies,
    COALESCE(g.passenger_count <> 0 AND g.trip_distance > 0 AND g.trip_distance <= 100 AND g.secs_crossed <= 86400,
      FALSE) AS is_clean,
    g.pickup_datetime >= TIMESTAMP '2015-01-01' AND g.pickup_datetime < TIMESTAMP '2025-01-01' AS in_period,
    (SELECT COUNT(*) FROM exact x WHERE x.cab_color = g.cab_color) AS factor_rows
  FROM groups g
)
SELECT cab_color, month_start, SUM(copies) AS raw_rows, COUNT(*) AS distinct_rows,
  COUNT(*) FILTER (WHERE is_clean) AS clean_rows,
  COALESCE(SUM(factor_rows) FILTER (WHERE is_clean AND in_period), 0) AS enriched_rows
FROM months GROUP BY ALL
