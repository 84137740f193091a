WITH kept AS (
  SELECT * FROM green_tripdata WHERE trip_distance < 100
), daily AS (
  SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day,
         max(lpep_dropoff_datetime) AS max_dropoff_datetime,
         max(passenger_count) AS max_passenger_count,
         max(trip_distance) AS max_trip_distance,
         max(fare_amount) AS max_fare_amount,
         max(tip_amount) AS max_tip_amount,
         max(total_amount) AS max_total_amount
  FROM kept GROUP BY 1
), calendar AS (
  SELECT CAST(d AS DATE) AS pickup_day
  FROM (SELECT min(pickup_day) AS lo, max(pickup_day) AS hi FROM daily) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)
)
SELECT c.pickup_day, d.max_dropoff_datetime, d.max_passenger_count, d.max_trip_distance,
       d.max_fare_amount, d.max_tip_amount, d.max_total_amount
FROM calendar c LEFT JOIN daily d USING (pickup_day)
