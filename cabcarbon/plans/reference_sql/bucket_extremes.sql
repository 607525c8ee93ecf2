SELECT taxi_type, dimension,
  arg_max(bucket, (avg_co2, -bucket)) AS heaviest_bucket, max(avg_co2) AS heaviest_avg_co2,
  arg_max(trips, (avg_co2, -bucket)) AS heaviest_trips,
  arg_min(bucket, (avg_co2, -bucket)) AS lightest_bucket, min(avg_co2) AS lightest_avg_co2,
  arg_min(trips, (avg_co2, -bucket)) AS lightest_trips
FROM buckets
GROUP BY ALL
