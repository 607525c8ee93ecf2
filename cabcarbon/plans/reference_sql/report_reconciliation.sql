, sums AS (
  SELECT f.taxi_type,
    COALESCE((SELECT SUM(trips) FROM buckets b WHERE b.taxi_type = f.taxi_type AND dimension = 'hour_of_day'), 0) AS h,
    COALESCE((SELECT SUM(trips) FROM buckets b WHERE b.taxi_type = f.taxi_type AND dimension = 'day_of_week'), 0) AS d,
    COALESCE((SELECT SUM(trips) FROM buckets b WHERE b.taxi_type = f.taxi_type AND dimension = 'week_of_year'), 0) AS w,
    COALESCE((SELECT SUM(trips) FROM buckets b WHERE b.taxi_type = f.taxi_type AND dimension = 'month_of_year'), 0) AS m,
    COALESCE((SELECT SUM(total_co2_kg) FROM monthly t WHERE t.taxi_type = f.taxi_type), 0.0) AS monthly_total_kg,
    COALESCE((SELECT SUM(CAST(trip_co2_kgs AS DECIMAL(24, 6))) FROM report r WHERE r.taxi_type = f.taxi_type), 0)
      AS yearly_total
  FROM fleets f
)
SELECT taxi_type, CAST(h AS BIGINT) AS trips_by_hour, CAST(d AS BIGINT) AS trips_by_weekday,
  CAST(w AS BIGINT) AS trips_by_week, CAST(m AS BIGINT) AS trips_by_month, monthly_total_kg,
  CAST(yearly_total AS DOUBLE) AS yearly_total_kg,
  h = d AND h = w AND h = m AND abs(monthly_total_kg - CAST(yearly_total AS DOUBLE)) <= 0.01 AS consistent
FROM sums
