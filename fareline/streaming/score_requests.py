"""Score prediction requests as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fareline.ml.requests import instances, parse_requests, quarantined
from fareline.ml.tip_model import PREDICTION, predict
from fareline.ml.features import FEATURES
from fareline.streaming.trip_files import ANY_AGE


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # Each micro-batch owns the partition named by its id and overwrites only that one, so a
    # batch replayed after a failure replaces its own earlier output instead of adding to it.
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start_request_scoring_stream(spark: SparkSession, source_dir: str, schema: StructType,
                                 model: PipelineModel, out_dir: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Score every request landing in ``source_dir`` (Parquet files of request_id,
    received_at, body) with ``model``.

    Scored instances go to ``out_dir/scored`` and unreadable requests, with their reason,
    to ``out_dir/quarantine``. Requests are scored in arrival order with no lateness cutoff.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def score(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_requests(batch)
        scored = predict(model, instances(parsed)).select(
            "request_id", "instance_index", *FEATURES, PREDICTION)
        _write_batch(scored, f"{out_dir}/scored", batch_id)
        _write_batch(quarantined(parsed), f"{out_dir}/quarantine", batch_id)

    writer = stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """All instances scored so far."""
    return spark.read.parquet(f"{out_dir}/scored").drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")
