SELECT cab_color, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, COUNT(*) AS trip_rows
FROM clean
WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
GROUP BY ALL
