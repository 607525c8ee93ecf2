SELECT taxi_type, bucket, avg_co2, trips FROM buckets WHERE dimension = 'hour_of_day'
