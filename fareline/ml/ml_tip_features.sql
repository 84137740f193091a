SELECT CAST(passenger_count AS BIGINT) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
       CAST(payment_type AS VARCHAR) AS payment_type, CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(tolls_amount AS DOUBLE) AS tolls_amount, CAST(tip_amount AS DOUBLE) AS tip_amount
FROM yellow_tripdata WHERE fare_amount IS NOT NULL AND fare_amount != 0
