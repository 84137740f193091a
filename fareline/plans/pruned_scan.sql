SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_tripdata
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
