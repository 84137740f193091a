WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month
  FROM generate_series(DATE '2018-07-01', DATE '2022-06-01', INTERVAL 1 MONTH) AS t(m)
), wanted AS (
  SELECT s.service, m.month, s.service || '_tripdata_' || m.month || '.csv' AS file_name
  FROM (VALUES ('yellow'), ('green')) AS s(service), months m
), loaded AS (
  SELECT filename FROM yellow_tripdata WHERE filename IS NOT NULL
  UNION
  SELECT filename FROM green_tripdata WHERE filename IS NOT NULL
)
SELECT service, month, file_name FROM wanted WHERE file_name NOT IN (SELECT filename FROM loaded)
