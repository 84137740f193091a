"""Streams that stop and restart from their checkpoint give the batch result."""

import os
import shutil

from pyspark.sql import functions as F

from fareline.ml.requests import score_requests
from fareline.ml.tip_model import fit_tip_model
from fareline.plans.loading import load_files
from fareline.schemas import YELLOW
from fareline.sources.tables import read_table
from fareline.streaming.score_requests import read_scored, start_request_scoring_stream
from fareline.streaming.trip_files import start_trip_file_stream
from tests.test_loading import A, A_TIP_FIXED, B, C, write


def _arrive(src, landing, t):
    dst = os.path.join(landing, os.path.basename(src))
    shutil.copy(src, dst)
    os.utime(dst, (t, t))


def test_file_stream_restart_equals_backfill(spark, scratch):
    source = os.path.join(scratch, "source")
    landing = os.path.join(scratch, "landing")
    os.makedirs(source)
    os.makedirs(landing)
    jan = write(source, "yellow_tripdata_2019-01.csv", [A, A, B])
    feb = write(source, "yellow_tripdata_2019-02.csv", [A_TIP_FIXED, C])
    mar = write(source, "yellow_tripdata_2019-03.csv", [C, B])
    raw, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    _arrive(jan, landing, 1_000_000)
    start_trip_file_stream(spark, landing, raw, ckpt, YELLOW).awaitTermination()
    _arrive(feb, landing, 1_000_010)
    _arrive(mar, landing, 1_000_020)
    start_trip_file_stream(spark, landing, raw, ckpt, YELLOW).awaitTermination()
    start_trip_file_stream(spark, landing, raw, ckpt, YELLOW).awaitTermination()
    streamed = spark.read.parquet(raw).drop("pickup_month")
    batch = load_files(spark, [jan, feb, mar], os.path.join(scratch, "batch"), YELLOW)
    assert streamed.count() == 4
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_request_stream_restart_equals_batch_scoring(spark, sf001, scratch):
    model = fit_tip_model(
        read_table(spark, sf001, "yellow_tripdata").where("fare_amount != 0 and tip_amount is not null")
        .select(F.col("passenger_count"), "trip_distance",
                F.col("PULocationID").cast("string").alias("PULocationID"),
                F.col("DOLocationID").cast("string").alias("DOLocationID"),
                F.col("payment_type").cast("string").alias("payment_type"),
                "fare_amount", "tolls_amount", "tip_amount"))
    requests = read_table(spark, sf001, "tip_score_requests")
    landing = os.path.join(scratch, "landing")
    halves = requests.withColumn("half", (F.col("request_id") % 2).cast("int"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for h in (0, 1):
        halves.where(F.col("half") == h).drop("half").write.mode("append").parquet(landing)
        start_request_scoring_stream(spark, landing, requests.schema, model, out, ckpt) \
            .awaitTermination()
    streamed = read_scored(spark, out)
    batch = score_requests(model, requests)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
