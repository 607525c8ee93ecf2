, zones AS (
  SELECT taxi_type, pu_location_id, COUNT(*) AS trips, SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS kg
  FROM report GROUP BY ALL
)
SELECT taxi_type, pu_location_id, trips, CAST(kg AS DOUBLE) AS total_co2_kg, CAST(kg AS DOUBLE) / trips AS avg_co2,
  CASE WHEN SUM(kg) OVER (PARTITION BY taxi_type) <> 0
    THEN CAST(kg AS DOUBLE) / CAST(SUM(kg) OVER (PARTITION BY taxi_type) AS DOUBLE) END AS share_of_fleet
FROM zones
