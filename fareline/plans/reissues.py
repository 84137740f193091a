"""Replacing a monthly trip file that its publisher has issued anew.

An insert-only load would keep the old version's rows. Here the raw table ends up as if only the new
version had ever been loaded: its rows replace the old ones, and rows of later files that only the
old version kept out are stored after all.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import file_month
from fareline.plans.loading import (
    MONTH_PARTITION,
    first_file_rows,
    in_pickup_months,
    keyed_batch,
    loaded_files,
    pickup_months,
    raw_table_schema,
    read_raw_table,
    record_loaded,
)
from fareline.schemas import YELLOW, TripService
from fareline.sources.files import read_csv_positional


def _table_name(path: str) -> str:
    return posixpath.basename(path).removesuffix(".gz")


def _keyed(spark: SparkSession, paths: list[str], svc: TripService) -> DataFrame:
    return keyed_batch(read_csv_positional(spark, paths, svc.load_schema, validate_all_columns=False), svc)


def replace_file(spark: SparkSession, new_path: str, other_paths: list[str], raw_path: str,
                 svc: TripService = YELLOW) -> DataFrame:
    """Put the file at ``new_path`` in the place of the loaded one of that name; return the raw table.

    ``other_paths`` are the monthly files the table was loaded from. Of these, only loaded ones of later
    months are read, and only if the new version lacks trips of the old one.

    A fingerprint holds the pickup time, so only the pickup months of both versions can change. Each
    is replaced as a whole by rows that depend on no other month. A run that stopped midway is
    therefore mended by running it again, and a further run changes nothing.
    """
    name = _table_name(new_path)
    raw = spark.read.schema(raw_table_schema(svc)).parquet(raw_path)
    old = raw.where(F.col("filename") == name)
    new = _keyed(spark, [new_path], svc).checkpoint()
    months = sorted({*pickup_months(old), *pickup_months(new)}, key=str)
    stamped = raw.where(in_pickup_months(months) & (F.col("filename") != name)).withColumn(
        "__file_month", F.regexp_replace(file_month("filename"), "-", "").cast("int"))
    rows = stamped.unionByName(new)

    gone = old.select("unique_row_id").distinct().join(new, "unique_row_id", "left_anti").checkpoint()
    done = loaded_files(spark, raw_path)
    later = [path for path in other_paths if _table_name(path) in done and _table_name(path) > name]
    if later and not gone.isEmpty():
        rows = rows.unionByName(_keyed(spark, later, svc).where(in_pickup_months(months))
                                .join(gone, "unique_row_id", "left_semi"))

    # Saved first, because the months are written over the files they are read from.
    rows = rows.checkpoint()
    (first_file_rows(rows).select(*svc.raw_schema.names, MONTH_PARTITION).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_PARTITION).parquet(raw_path))
    # Months that have no row left are not part of that write.
    nothing = spark.createDataFrame([], svc.raw_schema)
    for month in set(months) - set(pickup_months(rows)):
        folder = f"{MONTH_PARTITION}={month or '__HIVE_DEFAULT_PARTITION__'}"
        nothing.write.mode("overwrite").parquet(f"{raw_path.rstrip('/')}/{folder}")
    if name not in done:
        record_loaded(spark, raw_path, [name])
    return read_raw_table(spark, raw_path, svc)
