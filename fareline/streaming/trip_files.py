"""Merge monthly trip files into the raw table as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.plans.loading import ensure_raw_table, merge_files, record_loaded
from fareline.schemas import TripService

SOURCE_FILE = "__source_file"

# By default Spark ignores files a week older than the newest one it has seen.
ANY_AGE = "36500d"


def start_trip_file_stream(spark: SparkSession, landing_dir: str, raw_path: str,
                           checkpoint: str, svc: TripService,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start a stream that reads each new CSV file in ``landing_dir`` under the service's
    load schema and merges it into the raw table at ``raw_path``.

    Each micro-batch runs the insert-only merge: within the batch a row is kept only from
    the earliest file (by file month) holding its fingerprint, and fingerprints already in
    the table are skipped. A batch replayed after a failure therefore adds nothing twice.
    There is no watermark: late pickups are accepted like any other row. The checkpoint
    records which files were processed, so a restart skips them; Spark allows one active
    run per checkpoint.
    """
    ensure_raw_table(spark, raw_path, svc)
    reader = (spark.readStream.schema(svc.load_schema).option("header", True)
              .option("enforceSchema", True).option("mode", "FAILFAST")
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(landing_dir).select("*", F.col("_metadata.file_name").alias(SOURCE_FILE))

    def merge(batch: DataFrame, batch_id: int) -> None:
        names = [r[0] for r in batch.select(SOURCE_FILE).distinct().collect()]
        if not names:
            return
        names = [n.removesuffix(".gz") for n in names]
        merge_files(spark, batch, raw_path, svc, names, file_col=SOURCE_FILE)
        record_loaded(spark, raw_path, names)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
