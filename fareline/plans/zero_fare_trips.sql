SELECT count(*)::BIGINT AS trips FROM yellow_tripdata WHERE fare_amount = 0
