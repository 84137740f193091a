WITH k AS (
  SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '') || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '') || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '') || coalesce(CAST(PULocationID AS VARCHAR), '') || coalesce(CAST(DOLocationID AS VARCHAR), '') || coalesce(rtrim(rtrim(CAST(CAST(fare_amount AS DECIMAL(38,9)) AS VARCHAR), '0'), '.'), '') || coalesce(rtrim(rtrim(CAST(CAST(trip_distance AS DECIMAL(38,9)) AS VARCHAR), '0'), '.'), '')) AS unique_row_id, * EXCLUDE (filename) FROM yellow_tripdata
), v AS (
  SELECT *, count(*) AS n FROM k GROUP BY ALL
)
SELECT unique_row_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS variants
FROM v GROUP BY unique_row_id HAVING count(*) > 1
