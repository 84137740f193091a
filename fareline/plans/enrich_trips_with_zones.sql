SELECT y.*, p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM yellow_tripdata y
LEFT JOIN taxi_zones p ON y.PULocationID = p.locationid
LEFT JOIN taxi_zones d ON y.DOLocationID = d.locationid
