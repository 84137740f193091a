SELECT count(*)::BIGINT AS trips FROM yellow_tripdata
WHERE date_trunc('year', tpep_pickup_datetime) = TIMESTAMP '2020-01-01 00:00:00'
