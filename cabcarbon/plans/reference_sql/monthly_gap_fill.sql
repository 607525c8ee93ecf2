SELECT f.taxi_type, CAST(m.month_start AS DATE) AS month_start, COALESCE(t.total_co2_kg, 0.0) AS total_co2_kg
FROM fleets f
CROSS JOIN generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS m(month_start)
LEFT JOIN monthly t ON t.taxi_type = f.taxi_type AND t.month_start = CAST(m.month_start AS DATE)
