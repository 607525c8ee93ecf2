, counts AS (
  SELECT f.cab_color,
    (SELECT COUNT(*) FROM enriched_pattern e WHERE e.cab_color = f.cab_color AND pickup_datetime IS NULL) AS pickup_datetime,
    (SELECT COUNT(*) FROM enriched_pattern e WHERE e.cab_color = f.cab_color AND trip_co2_kgs IS NULL) AS trip_co2_kgs
  FROM fleets f
)
SELECT cab_color, column_name, null_rows, null_rows = 0 AS passed
FROM counts UNPIVOT (null_rows FOR column_name IN (pickup_datetime, trip_co2_kgs))
