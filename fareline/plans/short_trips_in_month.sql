SELECT count(*)::BIGINT AS trips
FROM green_tripdata
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2019-12-01 00:00:00'
  AND trip_distance <= 1.0
