WITH trips AS (
  SELECT 'yellow' AS service, VendorID AS vendor, tpep_pickup_datetime AS pickup,
         tpep_dropoff_datetime AS dropoff, PULocationID AS pu, DOLocationID AS dropoff_id
  FROM yellow_tripdata
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID
  FROM green_tripdata
), periods AS (
  SELECT service, grain, date_trunc(grain, pickup) AS period, count(*) AS n
  FROM trips, (VALUES ('hour'), ('day'), ('month'), ('year')) grains(grain)
  WHERE pickup IS NOT NULL
  GROUP BY ALL
)
SELECT service, grain, count(*) AS partitions, max(n) AS largest_rows, min(n) AS smallest_rows,
       4000 - count(*) AS partitions_left
FROM periods GROUP BY service, grain
