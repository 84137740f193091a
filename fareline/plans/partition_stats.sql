SELECT 'yellow_tripdata_partitioned' AS table_name,
       strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id,
       count(*)::BIGINT AS total_rows
FROM yellow_tripdata GROUP BY 2 ORDER BY total_rows DESC, partition_id ASC
