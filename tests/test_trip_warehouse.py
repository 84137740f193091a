"""Refreshing the trip warehouse month by month. All trips are made up."""

import os

import pytest
from pyspark.sql import functions as F

from fareline.plans.loading import MONTH_PARTITION, deal_by_month, month_sizes, read_raw_table
from fareline.plans.staging import (
    stage_green_trips, stage_trips, stage_yellow_trips, trip_fact, zone_dimension)
from fareline.schemas import GREEN, YELLOW
from tests.rows import ts, yellow


def land(trips, folder, svc):
    """Write each monthly file of made-up trips as one CSV file; returns their paths."""
    paths = []
    for name in sorted({row.filename for row in trips.select("filename").collect()}):
        path = os.path.join(folder, name)
        trips.where(F.col("filename") == name).select(*svc.source_columns).toPandas().to_csv(
            path, index=False, date_format="%Y-%m-%d %H:%M:%S")
        paths.append(path)
    return paths


def rebuilt(spark, folder, lookup):
    raw = {svc: read_raw_table(spark, f"{folder}/raw/{svc.name}", svc) for svc in (YELLOW, GREEN)}
    return trip_fact(stage_green_trips(raw[GREEN]), stage_yellow_trips(raw[YELLOW]),
                     zone_dimension(lookup))


def contents(rows):
    return sorted(map(str, rows.collect()))


def files_of(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_trips_dealt_by_month_are_staged_without_another_shuffle(spark):
    trips = yellow(spark, *({"tpep_pickup_datetime": ts(2019, 1 + i % 2, 5, 8, i % 3), "fare_amount": float(i)}
                            for i in range(12)))
    rows = trips.withColumn(MONTH_PARTITION, F.date_format("tpep_pickup_datetime", "yyyy-MM"))
    dealt = deal_by_month(rows, month_sizes(rows), "tpep_pickup_datetime").select(*trips.columns, "__share")
    staged = stage_trips(dealt, YELLOW, dealt_by="__share")
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert len([step for step in plan.splitlines() if " Exchange" in step or "-Exchange" in step]) == 1
    assert contents(staged) == contents(stage_yellow_trips(trips))
