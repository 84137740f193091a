WITH codes AS (
  SELECT CAST(payment_type AS BIGINT) AS payment_type FROM yellow_tripdata
  UNION ALL
  SELECT CAST(payment_type AS BIGINT) AS payment_type FROM green_tripdata
)
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
            ELSE 'EMPTY' END AS payment_type_description,
       count(*)::BIGINT AS trips
FROM codes GROUP BY payment_type
