SELECT z.zone AS pickup_zone, count(*)::BIGINT AS trips
FROM green_tripdata g JOIN taxi_zones z ON g.PULocationID = z.locationid
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2019-11-18' AND z.zone IS NOT NULL
GROUP BY z.zone
ORDER BY trips DESC, pickup_zone ASC
LIMIT 1
