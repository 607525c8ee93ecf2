, period_clean AS (
  SELECT c.*, x.gpm FROM clean c JOIN exact x USING (cab_color)
  WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2020-01-01'
)
SELECT upper(cab_color) AS taxi_type, CAST(hour(pickup_datetime) AS INTEGER) AS bucket,
  CAST(SUM(CAST(ROUND(trip_distance * gpm / 1000.0, 6) AS DECIMAL(24, 6))) AS DOUBLE) / COUNT(*) AS avg_co2,
  COUNT(*) AS trips
FROM period_clean GROUP BY ALL
