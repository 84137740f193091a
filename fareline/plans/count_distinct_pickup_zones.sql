SELECT count(DISTINCT PULocationID)::BIGINT AS zones FROM yellow_tripdata
