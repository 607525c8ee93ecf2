SELECT cab_color, source_file, COUNT(*) AS trip_rows,
  COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickups,
  COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_dropoffs,
  COUNT(*) FILTER (WHERE pu_location_id IS NULL) AS null_zones,
  min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM raw GROUP BY ALL
