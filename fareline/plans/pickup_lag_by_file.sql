WITH rows AS (
  SELECT filename, tpep_pickup_datetime AS pickup FROM yellow_tripdata
  UNION ALL
  SELECT filename, lpep_pickup_datetime AS pickup FROM green_tripdata
)
SELECT filename,
       CAST((year(pickup) * 12 + month(pickup))
            - (CAST(substr(regexp_extract(filename, '(\d{4}-\d{2})', 1), 1, 4) AS INTEGER) * 12
               + CAST(substr(regexp_extract(filename, '(\d{4}-\d{2})', 1), 6, 2) AS INTEGER)) AS INTEGER) AS month_lag,
       count(*)::BIGINT AS rows
FROM rows GROUP BY 1, 2
