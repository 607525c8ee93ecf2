SELECT taxi_type, dimension, bucket, avg_co2, trips,
  CAST(row_number() OVER (PARTITION BY taxi_type, dimension ORDER BY avg_co2 DESC, bucket ASC) AS INTEGER) AS position
FROM buckets
