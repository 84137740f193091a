SELECT d.zone AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM green_tripdata g
JOIN taxi_zones p ON g.PULocationID = p.locationid
LEFT JOIN taxi_zones d ON g.DOLocationID = d.locationid
WHERE p.zone = (SELECT zone FROM taxi_zones WHERE locationid = 74)
  AND d.zone IS NOT NULL
GROUP BY d.zone
ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC
LIMIT 1
