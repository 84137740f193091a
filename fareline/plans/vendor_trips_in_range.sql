SELECT count(*)::BIGINT AS trips FROM yellow_tripdata
WHERE VendorID = 1
  AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
