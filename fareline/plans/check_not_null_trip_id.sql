WITH s AS (
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime ORDER BY PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST, payment_type ASC NULLS FIRST, fare_amount ASC NULLS FIRST, tip_amount ASC NULLS FIRST, trip_distance ASC NULLS FIRST, passenger_count ASC NULLS FIRST, tolls_amount ASC NULLS FIRST, lpep_dropoff_datetime ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, RatecodeID ASC NULLS FIRST, extra ASC NULLS FIRST, mta_tax ASC NULLS FIRST, ehail_fee ASC NULLS FIRST, improvement_surcharge ASC NULLS FIRST, total_amount ASC NULLS FIRST, trip_type ASC NULLS FIRST, congestion_surcharge ASC NULLS FIRST, filename ASC NULLS FIRST) AS rn
  FROM green_tripdata WHERE VendorID IS NOT NULL
)
SELECT md5(concat_ws('-', coalesce(CAST(VendorID AS VARCHAR), '␀'), coalesce(CAST(lpep_pickup_datetime AS VARCHAR), '␀'))) AS trip_id,
       CAST(VendorID AS BIGINT) AS vendor_id,
       CAST(RatecodeID AS BIGINT) AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
       CAST(trip_type AS BIGINT) AS trip_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
       CAST(extra AS DECIMAL(38,9)) AS extra,
       CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
       CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
       coalesce(CAST(payment_type AS BIGINT), 0) AS payment_type,
       CASE CAST(payment_type AS BIGINT) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
FROM ranked WHERE rn = 1
)
SELECT * FROM s WHERE trip_id IS NULL
