SELECT report_file, data_rows FROM (
  SELECT 'largest_co2_trip.csv' AS report_file, (SELECT COUNT(DISTINCT taxi_type) FROM report) AS data_rows
  UNION ALL SELECT 'buckets_hour_of_day.csv', (SELECT COUNT(*) FROM buckets WHERE dimension = 'hour_of_day')
  UNION ALL SELECT 'buckets_day_of_week.csv', (SELECT COUNT(*) FROM buckets WHERE dimension = 'day_of_week')
  UNION ALL SELECT 'buckets_week_of_year.csv', (SELECT COUNT(*) FROM buckets WHERE dimension = 'week_of_year')
  UNION ALL SELECT 'buckets_month_of_year.csv', (SELECT COUNT(*) FROM buckets WHERE dimension = 'month_of_year')
  UNION ALL SELECT 'monthly_totals_co2_by_month.csv', (SELECT COUNT(*) FROM monthly)
) WHERE data_rows > 0
