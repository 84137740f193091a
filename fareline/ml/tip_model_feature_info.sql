WITH f AS (
  SELECT CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
         CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
         CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, tolls_amount, tip_amount
  FROM yellow_tripdata WHERE fare_amount IS NOT NULL AND fare_amount != 0 AND tip_amount IS NOT NULL
)
SELECT 'passenger_count' AS input_name, min(passenger_count)::DOUBLE AS min, max(passenger_count)::DOUBLE AS max, avg(passenger_count) AS mean, stddev_samp(passenger_count) AS stddev, NULL::BIGINT AS category_count, (count(*) - count(passenger_count))::BIGINT AS null_count FROM f
UNION ALL SELECT 'trip_distance', min(trip_distance), max(trip_distance), avg(trip_distance), stddev_samp(trip_distance), NULL, (count(*) - count(trip_distance))::BIGINT FROM f
UNION ALL SELECT 'PULocationID', NULL, NULL, NULL, NULL, count(DISTINCT PULocationID)::BIGINT, (count(*) - count(PULocationID))::BIGINT FROM f
UNION ALL SELECT 'DOLocationID', NULL, NULL, NULL, NULL, count(DISTINCT DOLocationID)::BIGINT, (count(*) - count(DOLocationID))::BIGINT FROM f
UNION ALL SELECT 'payment_type', NULL, NULL, NULL, NULL, count(DISTINCT payment_type)::BIGINT, (count(*) - count(payment_type))::BIGINT FROM f
UNION ALL SELECT 'fare_amount', min(fare_amount), max(fare_amount), avg(fare_amount), stddev_samp(fare_amount), NULL, (count(*) - count(fare_amount))::BIGINT FROM f
UNION ALL SELECT 'tolls_amount', min(tolls_amount), max(tolls_amount), avg(tolls_amount), stddev_samp(tolls_amount), NULL, (count(*) - count(tolls_amount))::BIGINT FROM f
