WITH rows AS (
  SELECT filename, VendorID, PULocationID, trip_distance, total_amount,
         tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_tripdata
  UNION ALL
  SELECT filename, VendorID, PULocationID, trip_distance, total_amount,
         lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff FROM green_tripdata
)
SELECT filename, count(*)::BIGINT AS file_rows,
       count(*) FILTER (WHERE dropoff < pickup)::BIGINT AS dropoff_before_pickup,
       count(*) FILTER (WHERE dropoff = pickup)::BIGINT AS zero_duration,
       count(*) FILTER (WHERE trip_distance = 0)::BIGINT AS zero_distance,
       count(*) FILTER (WHERE total_amount < 0)::BIGINT AS negative_total,
       count(*) FILTER (WHERE VendorID IS NULL)::BIGINT AS missing_vendor,
       count(*) FILTER (WHERE PULocationID IS NOT NULL
                        AND PULocationID NOT IN (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL))::BIGINT AS unknown_pickup_zone
FROM rows GROUP BY filename
