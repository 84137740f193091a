SELECT PULocationID, count(*)::BIGINT AS trips FROM yellow_tripdata
WHERE PULocationID IS NOT NULL GROUP BY PULocationID
