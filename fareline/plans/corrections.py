"""A stored trip table in which a trip sent again in a later file replaces its earlier version.

Monthly files repeat some trips of earlier ones, at times with another tip or payment type. Rows
describe the same trip when vendor, both times, both zones, fare and distance agree. The table keeps
the rows of the latest file that holds a trip and remembers which file held it first.

It is stored by pickup month. A trip never changes its pickup time, so new files rewrite only the
months they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.plans.loading import (
    MONTH_PARTITION,
    deal_by_month,
    fingerprint_columns,
    month_sizes,
    pickup_months,
)
from fareline.schemas import YELLOW, TripService
from fareline.sources.tables import ensure_table, read_table
from fareline.storage import fresh_location

HISTORY_COLUMNS = ["first_filename", "revised"]


def current_versions(rows: DataFrame, svc: TripService) -> DataFrame:
    """The rows of each trip's latest file, exact repeats once.

    ``rows`` carries ``first_filename`` and ``revised``, as known so far. A trip counts as revised once
    two files hold different rows for it, file names aside. The order in which files are given does
    not matter. Rows are shuffled once, by pickup month and trip; all versions of a trip meet there.
    """
    content = [c for c in rows.columns if c not in ("filename", *HISTORY_COLUMNS)]
    dealt = deal_by_month(rows, month_sizes(rows), *fingerprint_columns(svc))
    once = dealt.groupBy("__share", *content, "filename").agg(
        F.min("first_filename").alias("first_filename"), F.max("revised").alias("revised"))
    # Hashes skip NULLs, so which values are NULL is hashed as well.
    row_hash = F.xxhash64(*content, F.concat(*(F.col(c).isNull().cast("string") for c in content)))
    trip = [MONTH_PARTITION, "__share", *fingerprint_columns(svc)]
    versions, files = Window.partitionBy(*trip), Window.partitionBy(*trip, "filename")
    return (once.withColumns({"__hash": F.bit_xor(row_hash).over(files), "__rows": F.count(F.lit(1)).over(files)})
            .withColumns({
                "__latest": F.max("filename").over(versions),
                "first_filename": F.min("first_filename").over(versions),
                "revised": F.max("revised").over(versions)
                | (F.min("__hash").over(versions) != F.max("__hash").over(versions))
                | (F.min("__rows").over(versions) != F.max("__rows").over(versions))})
            .where(F.col("filename") == F.col("__latest"))
            .select(*content, "filename", *HISTORY_COLUMNS))


def read_current_trips(spark: SparkSession, path: str) -> DataFrame:
    """The table kept by ``apply_trip_files``, without its partition column."""
    return spark.read.parquet(path).drop(MONTH_PARTITION)


def apply_trip_files(trips: DataFrame, path: str, svc: TripService = YELLOW) -> DataFrame:
    """Bring the table at ``path`` up to date with the rows of one or more monthly files.

    Creates the table if there is none. Only the pickup months of ``trips`` are read and replaced.
    Applying files one by one or all at once gives the same table, and applying one again changes
    nothing; so a run that stopped midway is mended by running it again.
    """
    spark = trips.sparkSession
    new = trips.withColumns({
        "first_filename": F.col("filename"), "revised": F.lit(False),
        MONTH_PARTITION: F.date_format(svc.pickup_col, "yyyy-MM")})
    stored = ensure_table(spark, path, new.schema, [MONTH_PARTITION])
    touched = F.col(MONTH_PARTITION).isin(pickup_months(new))
    # Saved first, because the months are written over the files they are read from.
    current = current_versions(stored.where(touched).unionByName(new), svc).checkpoint()
    (current.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_PARTITION).parquet(path))
    return read_current_trips(spark, path)


def run_apply_trip_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All yellow files but the last in one go, then the last one on its own."""
    trips = read_table(spark, tables_dir, "yellow_tripdata")
    path = fresh_location(spark, "current_trips")
    last = trips.agg(F.max("filename")).first()[0]
    apply_trip_files(trips.where(F.col("filename") < last), path)
    return apply_trip_files(trips.where(F.col("filename") == last), path)
