WITH raw AS (
  SELECT 'yellow' AS cab_color, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
    CAST(PULocationID AS INTEGER) AS pu_location_id, CAST(DOLocationID AS INTEGER) AS do_location_id,
    CAST(payment_type AS INTEGER) AS payment_type, total_amount, source_file
  FROM yellow_trip_records
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime,
    CASE WHEN NOT isnan(passenger_count) THEN CAST(round_even(passenger_count, 0) AS INTEGER) END, trip_distance,
    CAST(pulocationid AS INTEGER), CAST(dolocationid AS INTEGER),
    CAST(payment_type AS INTEGER), total_amount, source_file
  FROM yellow_trip_records_early
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime,
    CASE WHEN NOT isnan(passenger_count) THEN CAST(round_even(passenger_count, 0) AS INTEGER) END, trip_distance,
    CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
    CASE WHEN NOT isnan(payment_type) THEN CAST(round_even(payment_type, 0) AS INTEGER) END, total_amount, source_file
  FROM green_trip_records
),
fleets AS (
  SELECT * FROM (VALUES ('yellow', 'YELLOW', 0), ('green', 'GREEN', 1)) AS t(cab_color, taxi_type, fleet_order)
),
factors AS (
  SELECT vehicle_type, CAST(NULLIF(trim(co2_grams_per_mile), '') AS DOUBLE) AS co2_grams_per_mile
  FROM emission_factors
),
exact AS (
  SELECT f.cab_color, COALESCE(e.co2_grams_per_mile, 300.0) AS gpm, e.vehicle_type IS NOT NULL AS matched
  FROM fleets f LEFT JOIN factors e ON lower(e.vehicle_type) = f.cab_color || '_taxi'
),
averages AS (
  SELECT f.cab_color,
    (SELECT avg(co2_grams_per_mile) FROM factors WHERE contains(lower(vehicle_type), f.cab_color)) AS matched_mean,
    (SELECT avg(co2_grams_per_mile) FROM factors) AS overall_mean
  FROM fleets f
),
pattern AS (
  SELECT cab_color, COALESCE(matched_mean, overall_mean) AS gpm FROM averages
),
boundaries AS (
  SELECT *, (epoch_us(dropoff_datetime) // 1000000) - (epoch_us(pickup_datetime) // 1000000) AS secs_crossed
  FROM raw
),
groups AS (
  SELECT cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id,
    do_location_id, total_amount, COUNT(*) AS copies, COUNT(DISTINCT payment_type) AS payment_types,
    ANY_VALUE(secs_crossed) AS secs_crossed
  FROM boundaries
  GROUP BY ALL
),
clean AS (
  SELECT cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id,
    do_location_id, total_amount
  FROM groups
  WHERE passenger_count <> 0 AND trip_distance > 0 AND trip_distance <= 100 AND secs_crossed <= 86400
),
features AS (
  SELECT c.*,
    CASE WHEN epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) > 0
      THEN trip_distance / ((CAST(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS DOUBLE) / 1e6) / 3600.0)
    END AS avg_mph,
    CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
    CAST(dayofweek(pickup_datetime) AS INTEGER) AS day_of_week,
    CAST(weekofyear(pickup_datetime) AS INTEGER) AS week_of_year,
    CAST(month(pickup_datetime) AS INTEGER) AS month_of_year
  FROM clean c
  WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
),
enriched AS (
  SELECT f.cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id,
    do_location_id, total_amount, ROUND(trip_distance * x.gpm / 1000.0, 6) AS trip_co2_kgs, avg_mph,
    hour_of_day, day_of_week, week_of_year, month_of_year
  FROM features f JOIN exact x ON f.cab_color = x.cab_color
),
enriched_pattern AS (
  SELECT f.cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id,
    do_location_id, total_amount, ROUND(trip_distance * x.gpm / 1000.0, 6) AS trip_co2_kgs, avg_mph,
    hour_of_day, day_of_week, week_of_year, month_of_year
  FROM features f JOIN pattern x ON f.cab_color = x.cab_color
),
report AS (
  SELECT upper(cab_color) AS taxi_type, * FROM enriched WHERE trip_co2_kgs IS NOT NULL
),
buckets AS (
  SELECT taxi_type, 'hour_of_day' AS dimension, hour_of_day AS bucket,
    CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) / COUNT(*) AS avg_co2, COUNT(*) AS trips
  FROM report GROUP BY ALL
  UNION ALL
  SELECT taxi_type, 'day_of_week', day_of_week,
    CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) / COUNT(*), COUNT(*)
  FROM report GROUP BY ALL
  UNION ALL
  SELECT taxi_type, 'week_of_year', week_of_year,
    CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) / COUNT(*), COUNT(*)
  FROM report GROUP BY ALL
  UNION ALL
  SELECT taxi_type, 'month_of_year', month_of_year,
    CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) / COUNT(*), COUNT(*)
  FROM report GROUP BY ALL
),
monthly AS (
  SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start,
    CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) AS DOUBLE) AS total_co2_kg
  FROM report GROUP BY ALL
)
