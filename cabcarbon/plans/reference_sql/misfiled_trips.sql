, named AS (
  SELECT cab_color, source_file,
    make_date(CAST(regexp_extract(source_file, '^([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet$', 2) AS INTEGER),
              CAST(regexp_extract(source_file, '^([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet$', 3) AS INTEGER), 1)
      AS file_month,
    CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month
  FROM raw
  WHERE regexp_matches(source_file, '^([a-z]+)_tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$')
    AND regexp_extract(source_file, '^([a-z]+)_tripdata_', 1) = cab_color
    AND pickup_datetime IS NOT NULL
)
SELECT cab_color, source_file, file_month, pickup_month, COUNT(*) AS trip_rows,
  CAST(date_diff('month', pickup_month, file_month) AS INTEGER) AS months_late
FROM named WHERE file_month <> pickup_month GROUP BY ALL
