SELECT 'VendorID' AS column_name, 'bigint' AS data_type, count(VendorID)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, 'timestamp_ntz' AS data_type, count(tpep_pickup_datetime)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, 'timestamp_ntz' AS data_type, count(tpep_dropoff_datetime)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'passenger_count' AS column_name, 'bigint' AS data_type, count(passenger_count)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'trip_distance' AS column_name, 'double' AS data_type, count(trip_distance)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'RatecodeID' AS column_name, 'bigint' AS data_type, count(RatecodeID)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'store_and_fwd_flag' AS column_name, 'string' AS data_type, count(store_and_fwd_flag)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'PULocationID' AS column_name, 'bigint' AS data_type, count(PULocationID)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'DOLocationID' AS column_name, 'bigint' AS data_type, count(DOLocationID)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'payment_type' AS column_name, 'bigint' AS data_type, count(payment_type)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'fare_amount' AS column_name, 'double' AS data_type, count(fare_amount)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'extra' AS column_name, 'double' AS data_type, count(extra)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'mta_tax' AS column_name, 'double' AS data_type, count(mta_tax)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'tip_amount' AS column_name, 'double' AS data_type, count(tip_amount)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'tolls_amount' AS column_name, 'double' AS data_type, count(tolls_amount)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'improvement_surcharge' AS column_name, 'double' AS data_type, count(improvement_surcharge)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'total_amount' AS column_name, 'double' AS data_type, count(total_amount)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'congestion_surcharge' AS column_name, 'double' AS data_type, count(congestion_surcharge)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
UNION ALL
SELECT 'filename' AS column_name, 'string' AS data_type, count(filename)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM yellow_tripdata
