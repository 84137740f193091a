"""Builders for small hand-made trip tables. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareline.schemas import GREEN, YELLOW, ZONE_SCHEMA

YELLOW_DEFAULTS = dict(
    VendorID=1, tpep_pickup_datetime=dt.datetime(2019, 1, 5, 8, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2019, 1, 5, 8, 20, 0), passenger_count=1,
    trip_distance=2.5, RatecodeID=1, store_and_fwd_flag="N", PULocationID=1, DOLocationID=2,
    payment_type=1, fare_amount=12.5, extra=0.5, mta_tax=0.5, tip_amount=2.0,
    tolls_amount=0.0, improvement_surcharge=0.3, total_amount=15.8,
    congestion_surcharge=2.5, filename="yellow_tripdata_2019-01.csv")

GREEN_DEFAULTS = dict(
    VendorID=2, lpep_pickup_datetime=dt.datetime(2019, 1, 5, 8, 0, 0),
    lpep_dropoff_datetime=dt.datetime(2019, 1, 5, 8, 20, 0), store_and_fwd_flag="N",
    RatecodeID=1, PULocationID=1, DOLocationID=2, passenger_count=1, trip_distance=2.5,
    fare_amount=12.5, extra=0.5, mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0,
    ehail_fee=None, improvement_surcharge=0.3, total_amount=15.8, payment_type=1,
    trip_type=1, congestion_surcharge=2.5, filename="green_tripdata_2019-01.csv")


def _schema(svc):
    return svc.by_name_schema.add("filename", "string")


def yellow(spark: SparkSession, *overrides: dict) -> DataFrame:
    rows = [tuple({**YELLOW_DEFAULTS, **o}[c] for c in _schema(YELLOW).names) for o in overrides]
    return spark.createDataFrame(rows, _schema(YELLOW))


def green(spark: SparkSession, *overrides: dict) -> DataFrame:
    rows = [tuple({**GREEN_DEFAULTS, **o}[c] for c in _schema(GREEN).names) for o in overrides]
    return spark.createDataFrame(rows, _schema(GREEN))


def zones(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [(1, "Manhattan", "Alpha", "Yellow Zone"), (2, "Queens", "Beta", "Boro Zone"),
                    (3, "Unknown", "Gamma", "N/A"), (4, None, "Delta", None)]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def ts(*args) -> dt.datetime:
    return dt.datetime(*args)
