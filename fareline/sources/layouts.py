"""Stored trip layouts: day-partitioned, day-partitioned and clustered, and per-period.

Date-range reads on the day-partitioned layouts touch only the partitions in the range;
clustered files are sorted by the cluster keys, so Parquet row-group statistics let key
filters skip data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

DAY_COLUMN = "pickup_date"


def _with_day(df: DataFrame, ts_col: str, day_col: str) -> DataFrame:
    return df.withColumn(day_col, F.to_date(F.col(ts_col)))


def write_by_day(df: DataFrame, path: str, ts_col: str, day_col: str = DAY_COLUMN,
                 cluster_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` partitioned by the calendar day of ``ts_col``, replacing earlier content,
    and read the stored table back.

    Rows are rebalanced by day before writing: every day's rows meet in one task, so each
    day is written as one file, while adaptive execution splits a day holding a large share
    of the rows over several tasks and packs small days together. Unlike range
    partitioning this needs no sampling pass over the input. With ``cluster_by`` (up to four
    keys) every file is sorted by day then the keys, NULLs first.
    """
    keys = list(cluster_by or [])
    if len(keys) > 4:
        raise ValueError("at most four cluster keys are supported")
    laid = _with_day(df, ts_col, day_col).hint("rebalance", day_col)
    laid = laid.sortWithinPartitions(day_col, *keys)
    laid.write.mode("overwrite").partitionBy(day_col).parquet(path)
    return read_day_table(df.sparkSession, path, df.schema, day_col)


def day_table_schema(schema: StructType, day_col: str = DAY_COLUMN) -> StructType:
    return StructType(list(schema.fields) + [StructField(day_col, DateType(), True)])


def read_day_table(spark: SparkSession, path: str, schema: StructType,
                   day_col: str = DAY_COLUMN) -> DataFrame:
    """Read a day-partitioned table with its day column typed as a date."""
    full = schema if day_col in schema.names else day_table_schema(schema, day_col)
    return spark.read.schema(full).parquet(path)


def read_day_range(table: DataFrame, first: str | None, last: str | None,
                   require_range: bool = True, day_col: str = DAY_COLUMN) -> DataFrame:
    """Rows of a day-partitioned table whose day lies in [first, last].

    The predicate is on the partition column itself, so only those days' folders are
    listed and read. With ``require_range``, a missing bound is an error rather than a
    scan of the whole table.
    """
    if require_range and (first is None or last is None):
        raise ValueError("a day range is required to read this table: give first and last")
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col(day_col) >= F.lit(first).cast("date"))
    if last is not None:
        cond = cond & (F.col(day_col) <= F.lit(last).cast("date"))
    return table.where(cond)


def partition_stats(table: DataFrame, table_name: str, day_col: str = DAY_COLUMN) -> DataFrame:
    """Stored rows per day partition, largest first (ties by day), to expose skew.

    Only the partition column is referenced, so no data column is decoded.
    """
    counts = table.groupBy(day_col).agg(F.count(F.lit(1)).alias("total_rows"))
    return (counts.select(F.lit(table_name).alias("table_name"),
                          F.date_format(day_col, "yyyyMMdd").alias("partition_id"),
                          "total_rows")
            .orderBy(F.desc("total_rows"), F.asc("partition_id")))


SMALL_PARTITION_BYTES = 10 * 1024 * 1024


def partition_sizes(table: DataFrame, day_col: str = DAY_COLUMN,
                    small_bytes: int = SMALL_PARTITION_BYTES) -> DataFrame:
    """Per stored day partition: rows, data files, bytes on storage and whether the partition
    is smaller than ``small_bytes`` (many small partitions make scans slow; a coarser grain
    such as months may suit the table better).

    Sizes come from each row's file metadata, so only the partition column is decoded.
    """
    files = table.select(day_col, F.col("_metadata.file_path").alias("__path"),
                         F.col("_metadata.file_size").alias("__size"))
    per_file = files.groupBy(day_col, "__path").agg(F.count(F.lit(1)).alias("__rows"),
                                                    F.max("__size").alias("__size"))
    per_day = per_file.groupBy(day_col).agg(
        F.sum("__rows").alias("total_rows"), F.count(F.lit(1)).alias("files"),
        F.sum("__size").alias("total_bytes"))
    return per_day.select(
        F.date_format(day_col, "yyyyMMdd").alias("partition_id"),
        F.col("total_rows").cast("bigint"), F.col("files").cast("bigint"),
        F.col("total_bytes").cast("bigint"),
        (F.col("total_bytes") < small_bytes).alias("small_partition"))


def write_periods(df: DataFrame, path: str, period: F.Column | str,
                  period_col: str = "month") -> DataFrame:
    """Store each period of ``df`` in its own partition, replacing only the periods present
    in ``df`` (dynamic partition overwrite); other stored periods are left untouched.

    Rows are rebalanced by period first, so each period becomes a few large files rather than one
    file per task. Returns the whole stored table.
    """
    tagged = df.withColumn(period_col, F.col(period) if isinstance(period, str) else period)
    (tagged.hint("rebalance", period_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(period_col).parquet(path))
    schema = StructType(list(df.schema.fields) + [StructField(period_col, StringType(), True)])
    return df.sparkSession.read.schema(schema).parquet(path)
