SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS max_trip_distance
FROM green_tripdata
WHERE trip_distance < 100
GROUP BY 1
ORDER BY max_trip_distance DESC, pickup_day ASC
LIMIT 1
