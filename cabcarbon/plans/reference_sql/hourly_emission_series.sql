, pieces AS (
  SELECT taxi_type, trip_co2_kgs, epoch_us(pickup_datetime) AS begins, epoch_us(dropoff_datetime) AS ends,
    unnest(generate_series(date_trunc('hour', pickup_datetime),
      greatest(pickup_datetime, dropoff_datetime - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM report
)
SELECT taxi_type, hour_start,
  SUM(CASE WHEN ends > begins
    THEN trip_co2_kgs * (least(ends, epoch_us(hour_start) + 3600000000) - greatest(begins, epoch_us(hour_start))) / (ends - begins)
    ELSE trip_co2_kgs END) AS co2_kg, COUNT(*) AS trips
FROM pieces GROUP BY ALL
