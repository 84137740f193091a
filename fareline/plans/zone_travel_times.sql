WITH trips AS (
  SELECT 'yellow' AS service, VendorID AS vendor, tpep_pickup_datetime AS pickup,
         tpep_dropoff_datetime AS dropoff, PULocationID AS pu, DOLocationID AS dropoff_id
  FROM yellow_tripdata
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID
  FROM green_tripdata
), ranked AS (
  SELECT pu, dropoff_id, epoch_us(dropoff) / 1e6 - epoch_us(pickup) / 1e6 AS seconds,
         row_number() OVER (PARTITION BY pu, dropoff_id ORDER BY dropoff - pickup) AS place,
         count(*) OVER (PARTITION BY pu, dropoff_id) AS n
  FROM trips WHERE dropoff_id IS NOT NULL AND dropoff > pickup
), pairs AS (
  SELECT pu, dropoff_id, count(*) AS trips,
         min(seconds) FILTER (WHERE 2 * place >= n) AS median_seconds,
         min(seconds) FILTER (WHERE 10 * place >= 9 * n) AS p90_seconds
  FROM ranked GROUP BY pu, dropoff_id
)
SELECT CAST(pu AS BIGINT) AS pickup_location_id, CAST(dropoff_id AS BIGINT) AS dropoff_location_id,
       p.zone AS pickup_zone, d.zone AS dropoff_zone, trips, median_seconds, p90_seconds
FROM pairs
LEFT JOIN taxi_zones p ON p.locationid = pu
LEFT JOIN taxi_zones d ON d.locationid = dropoff_id
