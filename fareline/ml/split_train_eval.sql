WITH f AS (
  SELECT CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
         CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
         CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, tolls_amount, tip_amount
  FROM yellow_tripdata WHERE fare_amount IS NOT NULL AND fare_amount != 0 AND tip_amount IS NOT NULL
)
SELECT *, (('0x' || substr(md5(concat_ws('|', coalesce(CAST(passenger_count AS VARCHAR), '∅'), coalesce(CAST(trip_distance AS VARCHAR), '∅'), coalesce(CAST(PULocationID AS VARCHAR), '∅'), coalesce(CAST(DOLocationID AS VARCHAR), '∅'), coalesce(CAST(payment_type AS VARCHAR), '∅'), coalesce(CAST(fare_amount AS VARCHAR), '∅'), coalesce(CAST(tolls_amount AS VARCHAR), '∅'), coalesce(CAST(tip_amount AS VARCHAR), '∅'))), 1, 8))::BIGINT % 100) < 20 AS is_eval FROM f
