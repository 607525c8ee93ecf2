SELECT CAST(m.month_start AS DATE) AS month_start,
  COALESCE((SELECT total_co2_kg FROM monthly t WHERE t.taxi_type = 'YELLOW' AND t.month_start = CAST(m.month_start AS DATE)), 0.0)
    AS yellow_co2_kg,
  COALESCE((SELECT total_co2_kg FROM monthly t WHERE t.taxi_type = 'GREEN' AND t.month_start = CAST(m.month_start AS DATE)), 0.0)
    AS green_co2_kg
FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS m(month_start)
