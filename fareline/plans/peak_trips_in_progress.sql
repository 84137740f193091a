WITH trips AS (
  SELECT 'yellow' AS service, VendorID AS vendor, tpep_pickup_datetime AS pickup,
         tpep_dropoff_datetime AS dropoff, PULocationID AS pu, DOLocationID AS dropoff_id
  FROM yellow_tripdata
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID
  FROM green_tripdata
), under_way AS (
  SELECT DISTINCT * FROM trips WHERE dropoff > pickup
), moments AS (
  SELECT service, pickup AS moment, 1 AS change FROM under_way
  UNION ALL
  SELECT service, dropoff, -1 FROM under_way
  UNION ALL
  SELECT service, unnest(generate_series(date_trunc('day', pickup) + INTERVAL 1 DAY, dropoff,
                                         INTERVAL 1 DAY)), 0
  FROM under_way
), levels AS (
  SELECT service, moment, sum(change) OVER (PARTITION BY service ORDER BY moment) AS level
  FROM moments
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service, CAST(moment AS DATE)
                               ORDER BY level DESC, moment) AS place
  FROM levels
)
SELECT service, CAST(moment AS DATE) AS day, CAST(level AS BIGINT) AS peak_trips,
       moment AS peak_time
FROM ranked WHERE place = 1 AND level > 0
