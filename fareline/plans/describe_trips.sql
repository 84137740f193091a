SELECT 'VendorID' AS column_name, count(VendorID)::BIGINT AS count, avg(VendorID::DOUBLE) AS mean, stddev_samp(VendorID::DOUBLE) AS stddev, min(VendorID)::DOUBLE AS min, quantile_cont(VendorID::DOUBLE, 0.25) AS q25, quantile_cont(VendorID::DOUBLE, 0.5) AS q50, quantile_cont(VendorID::DOUBLE, 0.75) AS q75, max(VendorID)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'passenger_count' AS column_name, count(passenger_count)::BIGINT AS count, avg(passenger_count::DOUBLE) AS mean, stddev_samp(passenger_count::DOUBLE) AS stddev, min(passenger_count)::DOUBLE AS min, quantile_cont(passenger_count::DOUBLE, 0.25) AS q25, quantile_cont(passenger_count::DOUBLE, 0.5) AS q50, quantile_cont(passenger_count::DOUBLE, 0.75) AS q75, max(passenger_count)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'trip_distance' AS column_name, count(trip_distance)::BIGINT AS count, avg(trip_distance::DOUBLE) AS mean, stddev_samp(trip_distance::DOUBLE) AS stddev, min(trip_distance)::DOUBLE AS min, quantile_cont(trip_distance::DOUBLE, 0.25) AS q25, quantile_cont(trip_distance::DOUBLE, 0.5) AS q50, quantile_cont(trip_distance::DOUBLE, 0.75) AS q75, max(trip_distance)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'RatecodeID' AS column_name, count(RatecodeID)::BIGINT AS count, avg(RatecodeID::DOUBLE) AS mean, stddev_samp(RatecodeID::DOUBLE) AS stddev, min(RatecodeID)::DOUBLE AS min, quantile_cont(RatecodeID::DOUBLE, 0.25) AS q25, quantile_cont(RatecodeID::DOUBLE, 0.5) AS q50, quantile_cont(RatecodeID::DOUBLE, 0.75) AS q75, max(RatecodeID)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'PULocationID' AS column_name, count(PULocationID)::BIGINT AS count, avg(PULocationID::DOUBLE) AS mean, stddev_samp(PULocationID::DOUBLE) AS stddev, min(PULocationID)::DOUBLE AS min, quantile_cont(PULocationID::DOUBLE, 0.25) AS q25, quantile_cont(PULocationID::DOUBLE, 0.5) AS q50, quantile_cont(PULocationID::DOUBLE, 0.75) AS q75, max(PULocationID)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'DOLocationID' AS column_name, count(DOLocationID)::BIGINT AS count, avg(DOLocationID::DOUBLE) AS mean, stddev_samp(DOLocationID::DOUBLE) AS stddev, min(DOLocationID)::DOUBLE AS min, quantile_cont(DOLocationID::DOUBLE, 0.25) AS q25, quantile_cont(DOLocationID::DOUBLE, 0.5) AS q50, quantile_cont(DOLocationID::DOUBLE, 0.75) AS q75, max(DOLocationID)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'payment_type' AS column_name, count(payment_type)::BIGINT AS count, avg(payment_type::DOUBLE) AS mean, stddev_samp(payment_type::DOUBLE) AS stddev, min(payment_type)::DOUBLE AS min, quantile_cont(payment_type::DOUBLE, 0.25) AS q25, quantile_cont(payment_type::DOUBLE, 0.5) AS q50, quantile_cont(payment_type::DOUBLE, 0.75) AS q75, max(payment_type)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'fare_amount' AS column_name, count(fare_amount)::BIGINT AS count, avg(fare_amount::DOUBLE) AS mean, stddev_samp(fare_amount::DOUBLE) AS stddev, min(fare_amount)::DOUBLE AS min, quantile_cont(fare_amount::DOUBLE, 0.25) AS q25, quantile_cont(fare_amount::DOUBLE, 0.5) AS q50, quantile_cont(fare_amount::DOUBLE, 0.75) AS q75, max(fare_amount)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'extra' AS column_name, count(extra)::BIGINT AS count, avg(extra::DOUBLE) AS mean, stddev_samp(extra::DOUBLE) AS stddev, min(extra)::DOUBLE AS min, quantile_cont(extra::DOUBLE, 0.25) AS q25, quantile_cont(extra::DOUBLE, 0.5) AS q50, quantile_cont(extra::DOUBLE, 0.75) AS q75, max(extra)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'mta_tax' AS column_name, count(mta_tax)::BIGINT AS count, avg(mta_tax::DOUBLE) AS mean, stddev_samp(mta_tax::DOUBLE) AS stddev, min(mta_tax)::DOUBLE AS min, quantile_cont(mta_tax::DOUBLE, 0.25) AS q25, quantile_cont(mta_tax::DOUBLE, 0.5) AS q50, quantile_cont(mta_tax::DOUBLE, 0.75) AS q75, max(mta_tax)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'tip_amount' AS column_name, count(tip_amount)::BIGINT AS count, avg(tip_amount::DOUBLE) AS mean, stddev_samp(tip_amount::DOUBLE) AS stddev, min(tip_amount)::DOUBLE AS min, quantile_cont(tip_amount::DOUBLE, 0.25) AS q25, quantile_cont(tip_amount::DOUBLE, 0.5) AS q50, quantile_cont(tip_amount::DOUBLE, 0.75) AS q75, max(tip_amount)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'tolls_amount' AS column_name, count(tolls_amount)::BIGINT AS count, avg(tolls_amount::DOUBLE) AS mean, stddev_samp(tolls_amount::DOUBLE) AS stddev, min(tolls_amount)::DOUBLE AS min, quantile_cont(tolls_amount::DOUBLE, 0.25) AS q25, quantile_cont(tolls_amount::DOUBLE, 0.5) AS q50, quantile_cont(tolls_amount::DOUBLE, 0.75) AS q75, max(tolls_amount)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(improvement_surcharge)::BIGINT AS count, avg(improvement_surcharge::DOUBLE) AS mean, stddev_samp(improvement_surcharge::DOUBLE) AS stddev, min(improvement_surcharge)::DOUBLE AS min, quantile_cont(improvement_surcharge::DOUBLE, 0.25) AS q25, quantile_cont(improvement_surcharge::DOUBLE, 0.5) AS q50, quantile_cont(improvement_surcharge::DOUBLE, 0.75) AS q75, max(improvement_surcharge)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'total_amount' AS column_name, count(total_amount)::BIGINT AS count, avg(total_amount::DOUBLE) AS mean, stddev_samp(total_amount::DOUBLE) AS stddev, min(total_amount)::DOUBLE AS min, quantile_cont(total_amount::DOUBLE, 0.25) AS q25, quantile_cont(total_amount::DOUBLE, 0.5) AS q50, quantile_cont(total_amount::DOUBLE, 0.75) AS q75, max(total_amount)::DOUBLE AS max FROM yellow_tripdata
UNION ALL
SELECT 'congestion_surcharge' AS column_name, count(congestion_surcharge)::BIGINT AS count, avg(congestion_surcharge::DOUBLE) AS mean, stddev_samp(congestion_surcharge::DOUBLE) AS stddev, min(congestion_surcharge)::DOUBLE AS min, quantile_cont(congestion_surcharge::DOUBLE, 0.25) AS q25, quantile_cont(congestion_surcharge::DOUBLE, 0.5) AS q50, quantile_cont(congestion_surcharge::DOUBLE, 0.75) AS q75, max(congestion_surcharge)::DOUBLE AS max FROM yellow_tripdata
