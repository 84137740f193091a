SELECT DISTINCT VendorID FROM yellow_tripdata
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-15 00:00:00'
