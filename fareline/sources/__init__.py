"""Readers and writers: CSV and Parquet scans, external tables, partitioned layouts, JDBC."""
