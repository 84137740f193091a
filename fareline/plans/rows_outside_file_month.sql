WITH rows AS (
  SELECT filename, tpep_pickup_datetime AS pickup FROM yellow_tripdata
  UNION ALL
  SELECT filename, lpep_pickup_datetime AS pickup FROM green_tripdata
), months AS (
  SELECT filename, pickup,
         CAST(regexp_extract(filename, '(\d{4}-\d{2})', 1) || '-01 00:00:00' AS TIMESTAMP) AS start
  FROM rows
)
SELECT filename, count(*)::BIGINT AS file_rows,
       count(*) FILTER (WHERE pickup < start)::BIGINT AS earlier_rows,
       count(*) FILTER (WHERE pickup >= start + INTERVAL 1 MONTH)::BIGINT AS later_rows
FROM months GROUP BY filename
