SELECT DOLocationID, max(tip_amount) AS max_tip FROM yellow_tripdata
WHERE DOLocationID IS NOT NULL GROUP BY DOLocationID
