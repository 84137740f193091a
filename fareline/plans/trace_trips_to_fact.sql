WITH contents AS (
  SELECT 'yellow' AS service, trip.VendorID AS vendor, trip.tpep_pickup_datetime AS pickup,
         trip.PULocationID AS start_zone, trip.DOLocationID AS end_zone, n
  FROM (SELECT t AS trip, count(*) AS n
        FROM (SELECT * EXCLUDE (filename) FROM yellow_tripdata) AS t GROUP BY t)
  UNION ALL
  SELECT 'green', trip.VendorID, trip.lpep_pickup_datetime, trip.PULocationID, trip.DOLocationID, n
  FROM (SELECT t AS trip, count(*) AS n
        FROM (SELECT * EXCLUDE (filename) FROM green_tripdata) AS t GROUP BY t)
), survivors AS (
  SELECT service, vendor, pickup, sum(n) AS n, count(*) AS contents,
         first({'s': start_zone, 'e': end_zone}
               ORDER BY start_zone NULLS FIRST, end_zone NULLS FIRST) AS zones
  FROM contents GROUP BY ALL
), known AS (
  SELECT locationid FROM taxi_zones WHERE borough <> 'Unknown'
), placed AS (
  SELECT survivors.*, s.locationid IS NOT NULL AND e.locationid IS NOT NULL AS in_fact
  FROM survivors LEFT JOIN known s ON s.locationid = zones.s
  LEFT JOIN known e ON e.locationid = zones.e
)
SELECT service, strftime(pickup, '%Y-%m') AS pickup_month, sum(n)::BIGINT AS source_rows,
       coalesce(sum(n) FILTER (vendor IS NULL), 0)::BIGINT AS no_vendor_rows,
       coalesce(sum(n - contents) FILTER (vendor IS NOT NULL), 0)::BIGINT AS repeated_rows,
       coalesce(sum(contents - 1) FILTER (vendor IS NOT NULL), 0)::BIGINT AS merged_rows,
       count(*) FILTER (vendor IS NOT NULL AND NOT in_fact) AS unknown_zone_rows,
       count(*) FILTER (vendor IS NOT NULL AND in_fact) AS fact_rows
FROM placed GROUP BY ALL
