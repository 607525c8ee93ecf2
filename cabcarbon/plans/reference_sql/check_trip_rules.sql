, clean_groups AS (
  SELECT *, (epoch_us(dropoff_datetime) // 1000000) - (epoch_us(pickup_datetime) // 1000000) AS secs_crossed,
    COUNT(*) OVER (PARTITION BY cab_color, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
      pu_location_id, do_location_id, total_amount) AS copies
  FROM clean
), counts AS (
  SELECT f.cab_color,
    (SELECT COUNT(DISTINCT (pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id,
       do_location_id, total_amount)) FROM clean_groups g WHERE g.cab_color = f.cab_color AND copies > 1)
      AS duplicates_remaining,
    (SELECT COUNT(*) FROM clean_groups r WHERE r.cab_color = f.cab_color AND passenger_count = 0) AS zero_passengers,
    (SELECT COUNT(*) FROM clean_groups r WHERE r.cab_color = f.cab_color AND trip_distance = 0) AS zero_miles,
    (SELECT COUNT(*) FROM clean_groups r WHERE r.cab_color = f.cab_color AND trip_distance > 100) AS over_100_miles,
    (SELECT COUNT(*) FROM clean_groups r WHERE r.cab_color = f.cab_color AND secs_crossed > 86400) AS over_24_hours
  FROM fleets f
)
SELECT cab_color, "check", violations,
  bool_and(violations = 0) OVER (PARTITION BY cab_color) AS passed
FROM counts UNPIVOT (violations FOR "check" IN
  (duplicates_remaining, zero_passengers, zero_miles, over_100_miles, over_24_hours))
