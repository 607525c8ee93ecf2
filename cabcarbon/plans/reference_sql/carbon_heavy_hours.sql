SELECT taxi_type,
  arg_max(bucket, (avg_co2, -bucket)) AS heaviest_hour, max(avg_co2) AS heaviest_avg_co2,
  arg_max(trips, (avg_co2, -bucket)) AS heaviest_trips,
  arg_min(bucket, (avg_co2, -bucket)) AS lightest_hour, min(avg_co2) AS lightest_avg_co2,
  arg_min(trips, (avg_co2, -bucket)) AS lightest_trips
FROM buckets
WHERE dimension = 'hour_of_day'
GROUP BY ALL
