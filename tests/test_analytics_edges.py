"""Analytic queries on hand-made rows and against brute-force answers."""

import numpy as np
from pyspark.sql import functions as F

from fareline.operators.aggregates import approx_quantiles
from fareline.plans import analytics
from fareline.sources.tables import read_table
from tests.rows import green, ts, yellow


def test_resample_emits_empty_days(spark):
    g = green(spark, {"lpep_pickup_datetime": ts(2019, 1, 1, 10), "trip_distance": 3.0},
              {"lpep_pickup_datetime": ts(2019, 1, 3, 9), "trip_distance": 5.0,
               "passenger_count": None},
              {"lpep_pickup_datetime": ts(2019, 1, 3, 11), "trip_distance": 150.0})
    rows = analytics.daily_max_resample(g).orderBy("pickup_day").collect()
    assert [str(r["pickup_day"]) for r in rows] == ["2019-01-01", "2019-01-02", "2019-01-03"]
    assert rows[1]["max_trip_distance"] is None
    assert rows[2]["max_trip_distance"] == 5.0 and rows[2]["max_passenger_count"] is None


def test_whole_day_range_versus_timestamp_between(spark):
    y = yellow(spark, {"tpep_pickup_datetime": ts(2019, 3, 15, 8),
                       "tpep_dropoff_datetime": ts(2019, 3, 15, 8), "VendorID": 2},
               {"tpep_pickup_datetime": ts(2019, 3, 15, 0),
                "tpep_dropoff_datetime": ts(2019, 3, 15, 0), "VendorID": 1})
    by_day = {r[0] for r in analytics.vendors_in_range(y, "2019-03-01", "2019-03-15").collect()}
    by_ts = {r[0] for r in analytics.vendors_in_range_timestamp_between(
        y, "2019-03-01", "2019-03-15").collect()}
    assert by_day == {1, 2} and by_ts == {1}


def test_half_open_month_and_zero_counts(spark):
    g = green(spark, {"lpep_pickup_datetime": ts(2019, 11, 1), "trip_distance": 1.0},
              {"lpep_pickup_datetime": ts(2019, 12, 1), "trip_distance": 0.5},
              {"lpep_pickup_datetime": ts(2019, 11, 2), "trip_distance": None})
    assert analytics.short_trips_in_month(g).collect()[0]["trips"] == 1
    y = yellow(spark, {"tpep_pickup_datetime": ts(2019, 5, 1)})
    counts = {r["service"]: r["trips"] for r in analytics.trips_in_year(y, g, 2020).collect()}
    assert counts == {"yellow": 0, "green": 0}


def test_zero_fare_counts_negative_zero_only_as_zero(spark):
    y = yellow(spark, {"fare_amount": 0.0}, {"fare_amount": -0.0}, {"fare_amount": None},
               {"fare_amount": -5.0})
    assert analytics.zero_fare_trips(y).collect()[0]["trips"] == 2


def test_top_k_returns_min_k_n(spark):
    y = yellow(spark, {"trip_distance": 1.0}, {"trip_distance": 3.0}, {"trip_distance": None})
    assert [r["trip_distance"] for r in analytics.top_k_longest_trips(y, 10).collect()] == [3.0, 1.0]
    assert analytics.top_k_longest_trips(y, 1).count() == 1


def test_describe_matches_numpy_linear_quantiles(spark, sf01):
    y = read_table(spark, sf01, "yellow_tripdata")
    got = {r["column_name"]: r for r in analytics.describe_trips(y).collect()}
    pdf = y.select("fare_amount", "trip_distance", "passenger_count").toPandas()
    for c in pdf.columns:
        vals = pdf[c].dropna().to_numpy(dtype=float)
        for q, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert np.isclose(got[c][key], np.quantile(vals, q, method="linear"))
        assert np.isclose(got[c]["stddev"], vals.std(ddof=1))
        assert got[c]["count"] == len(vals)


def test_approx_quantiles_have_bounded_rank_error(spark, sf01):
    y = read_table(spark, sf01, "yellow_tripdata")
    got = {r["column_name"]: r for r in analytics.approx_trip_quantiles(y).collect()}
    pdf = y.select("trip_distance", "fare_amount", "tip_amount").toPandas()
    for c in pdf.columns:
        vals = np.sort(pdf[c].dropna().to_numpy(dtype=float))
        n = len(vals)
        assert got[c]["count"] == n
        for p, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[c][key]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_quantiles_report_columns_without_values(spark):
    table = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    rows = {r["column_name"]: r for r in approx_quantiles(table, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 2 and rows["a"]["p99"] == 3.0
    assert rows["b"]["count"] == 0 and rows["b"]["p50"] is None


def test_approx_distinct_zones_within_bounds(spark, sf01):
    y = read_table(spark, sf01, "yellow_tripdata")
    approx = analytics.approx_distinct_pickup_zones_per_day(y)
    exact = y.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_day")).agg(
        F.count_distinct("PULocationID").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, "pickup_day").collect()
    assert all(r["trips"] == r["n"] for r in rows)
    assert all(abs(r["approx_zones"] - r["exact"]) <= 0.15 * r["exact"] for r in rows)
    assert all(r["approx_zones"] >= 1 for r in rows if r["exact"] >= 1)
