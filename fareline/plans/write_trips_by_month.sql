SELECT *, regexp_extract(filename, '(\d{4}-\d{2})', 1) AS month FROM yellow_tripdata
