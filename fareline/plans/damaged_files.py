"""Loading monthly trip files that contain damaged lines.

Readable trips go into the raw table as in any other load. Every line that does not fit the declared
columns is set aside unchanged, with its file and the reason, so that all lines are accounted for.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.plans.loading import (
    ensure_raw_table,
    keyed_batch,
    loaded_files,
    merge_insert_only,
    read_raw_table,
    record_loaded,
)
from fareline.schemas import YELLOW, TripService
from fareline.storage import fresh_location

SHORT, LONG, BAD_VALUE = "short", "long", "bad_value"


def damage(line: Column, columns: int) -> Column:
    """Why an unreadable line does not fit: too few fields, too many, or a value of another type.

    Commas inside quotes do not separate fields.
    """
    commas = F.regexp_replace(F.regexp_replace(line, r'"(?:[^"\\]|\\.)*"', ""), "[^,]", "")
    fields = F.length(commas) + 1
    return F.when(fields < columns, SHORT).when(fields > columns, LONG).otherwise(BAD_VALUE)


def read_trip_lines(spark: SparkSession, paths: list[str], svc: TripService) -> DataFrame:
    """Rows of monthly CSV files; ``damaged_line`` holds the text of lines that do not fit, else NULL.

    Empty fields are NULL, and blank lines are no rows.
    """
    schema = svc.load_schema.add("damaged_line", "string")
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "damaged_line").option("columnPruning", False)
            .csv(paths))


def read_damaged_lines(spark: SparkSession, aside_path: str) -> DataFrame:
    """All lines set aside so far: ``line``, ``reason`` and ``filename``."""
    return spark.read.schema("line string, reason string, filename string").parquet(f"{aside_path}/lines")


def _saved(rows: DataFrame) -> DataFrame:
    """Rows stored for this run, so that files are parsed once; compressed, unlike a checkpoint."""
    path = fresh_location(rows.sparkSession, "trip-lines")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_damaged_files(spark: SparkSession, csv_paths: list[str], raw_path: str, aside_path: str,
                       svc: TripService = YELLOW) -> DataFrame:
    """Load monthly files, set their damaged lines aside under ``aside_path``, and report each file.

    The report counts a file's lines without the header, the rows that the raw table stores from it,
    and its damaged lines by reason. Files loaded earlier are not read again. The lines set aside are
    stored by file and replaced as a whole, so repeating a run that stopped midway adds none twice.
    """
    ensure_raw_table(spark, raw_path, svc)
    done = loaded_files(spark, raw_path)
    todo = {posixpath.basename(path).removesuffix(".gz"): path for path in csv_paths}
    listed = spark.createDataFrame([(name,) for name in todo], "filename string")
    todo = {name: path for name, path in todo.items() if name not in done}
    if todo:
        lines = _saved(keyed_batch(read_trip_lines(spark, list(todo.values()), svc), svc))
        line = F.col("damaged_line")
        (lines.where(line.isNotNull())
         .select(line.alias("line"), damage(line, len(svc.source_columns)).alias("reason"), "filename")
         .hint("rebalance", "filename").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("filename").parquet(f"{aside_path}/lines"))
        lines.groupBy("filename").agg(F.count(F.lit(1)).alias("file_rows")) \
            .coalesce(1).write.mode("append").parquet(f"{aside_path}/files")
        readable = lines.where(line.isNull()).drop("damaged_line")
        merge_insert_only(spark, readable, raw_path, svc, list(todo))
        record_loaded(spark, raw_path, list(todo))

    # A repeated run may have counted a file twice, with the same result.
    sizes = spark.read.schema("filename string, file_rows bigint").parquet(f"{aside_path}/files").distinct()
    stored = read_raw_table(spark, raw_path, svc).groupBy("filename").agg(
        F.count(F.lit(1)).alias("stored_rows"))
    reasons = read_damaged_lines(spark, aside_path).groupBy("filename").agg(*(
        F.count_if(F.col("reason") == reason).alias(f"{reason}_rows") for reason in (SHORT, LONG, BAD_VALUE)))
    report = listed
    for part in (sizes, stored, reasons):
        report = report.join(part, "filename", "left")
    return report.na.fill(0)
