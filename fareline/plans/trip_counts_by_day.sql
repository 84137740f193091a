SELECT 'yellow' AS service, CAST(tpep_pickup_datetime AS DATE) AS pickup_day, count(*)::BIGINT AS trips
FROM yellow_tripdata GROUP BY 2
UNION ALL
SELECT 'green' AS service, CAST(lpep_pickup_datetime AS DATE) AS pickup_day, count(*)::BIGINT AS trips
FROM green_tripdata GROUP BY 2
