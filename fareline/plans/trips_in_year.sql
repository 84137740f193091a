SELECT 'yellow' AS service, count(*)::BIGINT AS trips FROM yellow_tripdata
WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND tpep_pickup_datetime < TIMESTAMP '2021-01-01'
UNION ALL
SELECT 'green' AS service, count(*)::BIGINT AS trips FROM green_tripdata
WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND lpep_pickup_datetime < TIMESTAMP '2021-01-01'
