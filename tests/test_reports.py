"""Reports on hand-made rows (all values made up)."""

import pytest
from pyspark.sql import functions as F

from fareline.plans.reports import (
    compare_partition_grains,
    monthly_zone_revenue,
    peak_trips_in_progress,
    pickup_lag_by_file,
    trip_anomalies_by_file,
)
from fareline.plans.staging import stage_green_trips, stage_yellow_trips, trip_fact, zone_dimension
from tests.rows import green, ts, yellow, zones


def test_pickup_lag_counts_months_between_pickup_and_file(spark):
    y = yellow(spark, {"tpep_pickup_datetime": ts(2018, 12, 31, 23)},
               {"tpep_pickup_datetime": ts(2019, 1, 15)},
               {"tpep_pickup_datetime": ts(2019, 2, 1)},
               {"tpep_pickup_datetime": ts(2088, 1, 1)})
    g = green(spark, {"lpep_pickup_datetime": ts(2019, 1, 2)})
    got = {(r["filename"][:6], r["month_lag"]): r["rows"] for r in pickup_lag_by_file(y, g).collect()}
    assert got == {("yellow", -1): 1, ("yellow", 0): 1, ("yellow", 1): 1, ("yellow", 828): 1,
                   ("green_", 0): 1}


def test_anomalies_are_counted_per_file(spark):
    y = yellow(spark, {"tpep_dropoff_datetime": ts(2019, 1, 5, 7)},
               {"tpep_dropoff_datetime": ts(2019, 1, 5, 8), "trip_distance": 0.0},
               {"total_amount": -3.0, "VendorID": None, "PULocationID": 999})
    g = green(spark, {})
    rows = {r["filename"]: r for r in trip_anomalies_by_file(y, g, zones(spark)).collect()}
    r = rows["yellow_tripdata_2019-01.csv"]
    assert (r["file_rows"], r["dropoff_before_pickup"], r["zero_duration"], r["zero_distance"],
            r["negative_total"], r["missing_vendor"], r["unknown_pickup_zone"]) == (3, 1, 1, 1, 1, 1, 1)
    assert sum(v for k, v in rows["green_tripdata_2019-01.csv"].asDict().items()
               if k not in ("filename", "file_rows")) == 0


def test_revenue_trips_add_up_to_the_fact(spark):
    y = yellow(spark, {"tpep_pickup_datetime": ts(2019, 1, 1, 1), "fare_amount": 10.0},
               {"tpep_pickup_datetime": ts(2019, 1, 2, 1), "fare_amount": 5.25},
               {"tpep_pickup_datetime": ts(2019, 2, 2, 1), "fare_amount": 7.0})
    g = green(spark, {"fare_amount": 3.0})
    fact = trip_fact(stage_green_trips(g), stage_yellow_trips(y), zone_dimension(zones(spark)),
                     keep_service_type=True)
    rev = monthly_zone_revenue(fact)
    assert rev.agg(F.sum("trips")).collect()[0][0] == fact.count() == 4
    jan = rev.where((F.col("service_type") == "Yellow")
                    & (F.col("month") == F.lit("2019-01-01").cast("date"))).collect()[0]
    assert float(jan["sum_fare_amount"]) == 15.25 and jan["trips"] == 2


def test_a_long_trip_is_under_way_on_the_days_between(spark):
    y = yellow(spark, {"tpep_pickup_datetime": ts(2019, 1, 1, 20), "tpep_dropoff_datetime": ts(2019, 1, 5)},
               {"tpep_pickup_datetime": ts(2019, 1, 1, 20), "tpep_dropoff_datetime": ts(2019, 1, 5)},
               {"tpep_pickup_datetime": ts(2019, 1, 2, 7), "tpep_dropoff_datetime": ts(2019, 1, 2, 8)},
               {"tpep_pickup_datetime": ts(2019, 1, 2, 8), "tpep_dropoff_datetime": ts(2019, 1, 2, 9)},
               {"tpep_pickup_datetime": ts(2019, 1, 9, 8), "tpep_dropoff_datetime": ts(2019, 1, 9, 7)})
    rows = peak_trips_in_progress(y, green(spark, {}).limit(0)).orderBy("day").collect()
    assert [(r.day.day, r.peak_trips, r.peak_time) for r in rows] == [
        (1, 1, ts(2019, 1, 1, 20)), (2, 2, ts(2019, 1, 2, 7)), (3, 1, ts(2019, 1, 3)),
        (4, 1, ts(2019, 1, 4))]


def test_many_daily_partitions_give_a_warning(spark):
    y = yellow(spark, *[{"tpep_pickup_datetime": ts(2019, 1, day)} for day in (1, 2, 3)])
    with pytest.warns(UserWarning, match="yellow trips fill 3 daily partitions"):
        rows = compare_partition_grains(y, green(spark, {}).limit(0), limit=3).collect()
    assert len(rows) == 8
    assert {r.grain: r.partitions_left for r in rows if r.service == "yellow"} == {
        "hour": 0, "day": 0, "month": 2, "year": 2}
