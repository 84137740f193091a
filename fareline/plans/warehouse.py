"""Stored trip layouts and the queries that read them.

The day-partitioned table answers date-range queries by reading only the days in range; the
clustered table additionally sorts each day's files by the cluster keys so key filters can
skip row groups. Per-period storage lets a monthly batch be rewritten without touching the
other months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.columns import file_month
from fareline.sources.layouts import (
    partition_sizes,
    partition_stats,
    read_day_range,
    read_day_table,
    write_by_day,
    write_periods,
)
from fareline.sources.tables import read_table
from fareline.storage import (
    application_key, fresh_location, input_version, lasting_folder, next_copy, table_path)

PARTITIONED_TABLE = "yellow_tripdata_partitioned"
CLUSTERED_TABLE = "yellow_tripdata_clustered"

# Day-partitioned tables written in this application, by (application id, input folder,
# fingerprint of the input files).
_STORED: dict[tuple[str, str, str], str] = {}


def store_trips_by_day(spark: SparkSession, trips: DataFrame, path: str,
                       cluster_by: list[str] | None = None,
                       pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Write ``trips`` partitioned by pickup day (optionally clustered) and read it back."""
    return write_by_day(trips, path, pickup_col, cluster_by=cluster_by)


def rewrite_month_batches(trips: DataFrame, path: str,
                          months: list[str] | None = None) -> DataFrame:
    """Store each monthly file's rows under its file month; with ``months``, only those
    months' batches are written (replacing their stored rows)."""
    batch = trips
    if months:
        batch = trips.where(file_month("filename").isin(months))
    return write_periods(batch, path, file_month("filename"))


# Jobs over a folder of input tables -------------------------------------------------------

def _yellow(spark, d):
    return read_table(spark, d, "yellow_tripdata")


def _location(spark, name, tables_dir):
    return next_copy(spark, lasting_folder(spark, name, tables_dir))


def _input_key(spark, tables_dir):
    version = input_version(spark, table_path(tables_dir, "yellow_tripdata"))
    return application_key(spark), tables_dir, version


def run_write_trips_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All yellow trips stored by pickup day; a rerun replaces the table."""
    key = _input_key(spark, tables_dir)
    path = _location(spark, PARTITIONED_TABLE, tables_dir)
    stored = store_trips_by_day(spark, _yellow(spark, tables_dir), path)
    for old in [k for k, where in _STORED.items() if where == path or k[:2] == key[:2]]:
        del _STORED[old]
    _STORED[key] = path
    return stored


def partitioned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-partitioned yellow table, written again only when its input files change."""
    key = _input_key(spark, tables_dir)
    if key not in _STORED:
        return run_write_trips_partitioned(spark, tables_dir)
    schema = _yellow(spark, tables_dir).schema
    return read_day_table(spark, _STORED[key], schema)


def run_write_trips_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_trips_by_day(spark, _yellow(spark, tables_dir),
                              _location(spark, CLUSTERED_TABLE, tables_dir),
                              cluster_by=["VendorID"])


def run_write_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All monthly batches stored by month, then the 2020-03 batch written once more."""
    trips = _yellow(spark, tables_dir)
    path = fresh_location(spark, "yellow_tripdata_by_month")
    rewrite_month_batches(trips, path)
    return rewrite_month_batches(trips, path, ["2020-03"])


def run_pruned_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June 2019 read from the day-partitioned table."""
    table = partitioned_table(spark, tables_dir)
    return read_day_range(table, "2019-06-01", "2019-06-30", require_range=True)


def run_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = partitioned_table(spark, tables_dir)
    return partition_stats(table, PARTITIONED_TABLE)


def run_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and bytes per day partition of the stored trip table, with a flag for
    partitions under 10 MB."""
    return partition_sizes(partitioned_table(spark, tables_dir))
