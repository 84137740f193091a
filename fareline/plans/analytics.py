"""Analytic queries over raw trip tables.

Each query is a function of DataFrames and parameters, plus a ``run_*`` job that reads the
input tables from a folder and applies the default parameters. Filters are written so they
reach the Parquet scan (timestamp ranges rather than functions of the timestamp), and the
zone lookup, whose size is checked, is the only side ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import day_range, file_month, month_start
from fareline.functions.sql import register_payment_type_function
from fareline.operators.aggregates import (
    approx_quantiles,
    column_profile,
    daily_max,
    describe_numeric,
    numeric_columns,
)
from fareline.operators.joins import add_lookup_columns, bounded_broadcast
from fareline.sources.tables import read_table


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def short_trips_in_month(green: DataFrame, start: str = "2019-11-01 00:00:00",
                         end: str = "2019-12-01 00:00:00", max_distance: float = 1.0,
                         pickup_col: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips picked up in [start, end) with a distance of at most ``max_distance``."""
    p = F.col(pickup_col)
    return (green.where((p >= _ts(start)) & (p < _ts(end))
                        & (F.col("trip_distance") <= max_distance))
            .agg(F.count(F.lit(1)).alias("trips")))


def longest_trip_day(green: DataFrame, distance_cap: float = 100.0,
                     pickup_col: str = "lpep_pickup_datetime") -> DataFrame:
    """The pickup day whose longest trip under ``distance_cap`` is the longest of all days."""
    per_day = (green.where(F.col("trip_distance") < distance_cap)
               .groupBy(F.to_date(pickup_col).alias("pickup_day"))
               .agg(F.max("trip_distance").alias("max_trip_distance")))
    return per_day.orderBy(F.desc("max_trip_distance"), F.asc("pickup_day")).limit(1)


def busiest_pickup_zone(green: DataFrame, zones: DataFrame, day: str = "2019-11-18",
                        pickup_col: str = "lpep_pickup_datetime") -> DataFrame:
    """Zone name with the most pickups on ``day``; trips are grouped by the name's text."""
    on_day = green.where(day_range(pickup_col, day, day)).select("PULocationID")
    named = add_lookup_columns(on_day, zones, "PULocationID", "locationid",
                               {"zone": "pickup_zone"}, "inner")
    counts = (named.where(F.col("pickup_zone").isNotNull())
              .groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips")))
    return counts.orderBy(F.desc("trips"), F.asc("pickup_zone")).limit(1)


def top_tip_dropoff_zone(green: DataFrame, zones: DataFrame, pickup_zone: str | None = None,
                         default_location: int = 74) -> DataFrame:
    """For trips picked up in the zone named ``pickup_zone`` (by default the name of zone
    ``default_location``), the dropoff zone with the largest single tip."""
    if pickup_zone is None:
        name = zones.where(F.col("locationid") == default_location).select(F.col("zone").alias("__p"))
    else:
        name = zones.sparkSession.createDataFrame([(pickup_zone,)], "__p string")
    pickup_ids = zones.join(F.broadcast(name), zones["zone"] == F.col("__p"), "left_semi") \
        .select(F.col("locationid").alias("__pu"))
    trips = green.join(bounded_broadcast(pickup_ids),
                       green["PULocationID"] == F.col("__pu"), "left_semi")
    named = add_lookup_columns(trips.select("DOLocationID", "tip_amount"), zones,
                               "DOLocationID", "locationid", {"zone": "dropoff_zone"}, "left")
    per_zone = (named.where(F.col("dropoff_zone").isNotNull())
                .groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip")))
    return per_zone.orderBy(F.desc_nulls_last("max_tip"), F.asc("dropoff_zone")).limit(1)


def _year_bounds(year: int):
    return _ts(f"{year:04d}-01-01 00:00:00"), _ts(f"{year + 1:04d}-01-01 00:00:00")


def trips_in_year(yellow: DataFrame, green: DataFrame, year: int = 2020) -> DataFrame:
    """Trips per service whose pickup lies in ``year``; a service with none gives 0."""
    lo, hi = _year_bounds(year)

    def one(df, name, col):
        return (df.where((F.col(col) >= lo) & (F.col(col) < hi))
                .agg(F.count(F.lit(1)).alias("trips"))
                .select(F.lit(name).alias("service"), "trips"))
    return one(yellow, "yellow", "tpep_pickup_datetime").unionByName(
        one(green, "green", "lpep_pickup_datetime"))


def trips_in_year_trunc(yellow: DataFrame, year: int = 2020,
                        pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips whose pickup truncated to the year equals that year's first instant.

    The year's own range stands beside the truncation, because only a plain comparison reaches
    the Parquet scan.
    """
    first, end = _year_bounds(year)
    pickup = F.col(pickup_col)
    truncated = F.date_trunc("YEAR", pickup).cast("timestamp_ntz")
    return yellow.where((pickup >= first) & (pickup < end) & (truncated == first)).agg(F.count(F.lit(1)).alias("trips"))


def zero_fare_trips(yellow: DataFrame) -> DataFrame:
    """Trips whose fare is exactly zero (negative zero included, NULL excluded)."""
    return yellow.where(F.col("fare_amount") == 0.0).agg(F.count(F.lit(1)).alias("trips"))


def count_distinct_pickup_zones(yellow: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pickup zone ids."""
    return yellow.agg(F.count_distinct("PULocationID").alias("zones"))


# Daily maxima reported by the resample query, in output order.
RESAMPLED_COLUMNS = ["dropoff_datetime", "passenger_count", "trip_distance", "fare_amount",
                     "tip_amount", "total_amount"]


def daily_max_resample(green: DataFrame, distance_cap: float = 100.0,
                       pickup_col: str = "lpep_pickup_datetime",
                       dropoff_col: str = "lpep_dropoff_datetime") -> DataFrame:
    """Trips under ``distance_cap`` resampled to calendar days: each column's maximum taken
    separately, every day from the first to the last included."""
    kept = (green.where(F.col("trip_distance") < distance_cap)
            .withColumnRenamed(dropoff_col, "dropoff_datetime"))
    out = daily_max(kept, pickup_col, RESAMPLED_COLUMNS)
    return out.select("pickup_day", *[f"max_{c}" for c in RESAMPLED_COLUMNS])


def describe_trips(trips: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column."""
    return describe_numeric(trips, numeric_columns(trips))


def pickups_per_zone(yellow: DataFrame) -> DataFrame:
    """Trips per non-NULL pickup zone id."""
    return (yellow.where(F.col("PULocationID").isNotNull())
            .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips")))


def max_tip_per_dropoff_zone(yellow: DataFrame) -> DataFrame:
    """Largest tip per non-NULL dropoff zone id."""
    return (yellow.where(F.col("DOLocationID").isNotNull())
            .groupBy("DOLocationID").agg(F.max("tip_amount").alias("max_tip")))


def enrich_trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with pickup and dropoff borough and zone names; unmatched ids give NULLs."""
    out = add_lookup_columns(trips, zones, "PULocationID", "locationid",
                             {"borough": "pickup_borough", "zone": "pickup_zone"})
    return add_lookup_columns(out, zones, "DOLocationID", "locationid",
                              {"borough": "dropoff_borough", "zone": "dropoff_zone"})


def payment_type_descriptions(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Each raw payment code over both services with its label and trip count; the label
    comes from the SQL function ``payment_type_description``, registered here."""
    fn = register_payment_type_function(yellow.sparkSession)
    codes = yellow.select(F.col("payment_type").cast("bigint").alias("payment_type")).unionByName(
        green.select(F.col("payment_type").cast("bigint").alias("payment_type")))
    counts = codes.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("payment_type", F.expr(f"{fn}(payment_type)").alias(
        "payment_type_description"), "trips")


def trip_counts_by_day(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips per service and calendar pickup day."""
    days = yellow.select(F.lit("yellow").alias("service"),
                         F.to_date("tpep_pickup_datetime").alias("pickup_day")).unionByName(
        green.select(F.lit("green").alias("service"),
                     F.to_date("lpep_pickup_datetime").alias("pickup_day")))
    return days.groupBy("service", "pickup_day").agg(F.count(F.lit(1)).alias("trips"))


def top_k_longest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trips with the longest recorded distance (a top-k, planned as a per-task
    bounded sort followed by one merge of at most k rows per task)."""
    return (trips.where(F.col("trip_distance").isNotNull())
            .orderBy(F.desc("trip_distance")).limit(k))


def approx_distinct_pickup_zones_per_day(yellow: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an estimated number of distinct pickup zones per pickup day
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    return (yellow.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("PULocationID", rsd).alias("approx_zones")))


def approx_trip_quantiles(yellow: DataFrame) -> DataFrame:
    """Quartiles and 99th percentile of distance, fare and tip with rank error well within one
    percent of the count; the count is exact."""
    return approx_quantiles(yellow, ["trip_distance", "fare_amount", "tip_amount"])


def vendors_in_range(trips: DataFrame, first: str = "2019-06-01", last: str = "2019-06-30",
                     pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Distinct vendors (NULL included) with a pickup day in [first, last]."""
    return trips.where(day_range(pickup_col, first, last)).select("VendorID").distinct()


def vendors_in_range_timestamp_between(trips: DataFrame, first: str = "2019-03-01",
                                       last: str = "2019-03-15",
                                       dropoff_col: str = "tpep_dropoff_datetime") -> DataFrame:
    """Distinct vendors whose dropoff lies between two dates compared as timestamps, so a
    dropoff after midnight starting the last day is outside."""
    d = F.col(dropoff_col)
    lo = F.lit(first).cast("date").cast("timestamp_ntz")
    hi = F.lit(last).cast("date").cast("timestamp_ntz")
    return trips.where((d >= lo) & (d <= hi)).select("VendorID").distinct()


def vendor_trips_in_range(trips: DataFrame, vendor: int = 1, first: str = "2019-06-01",
                          last: str = "2020-12-31",
                          pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """One vendor's trips with a pickup day in [first, last]."""
    return (trips.where((F.col("VendorID") == vendor) & day_range(pickup_col, first, last))
            .agg(F.count(F.lit(1)).alias("trips")))


def rows_outside_file_month(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Per source file, rows picked up before its month starts or after it ends."""
    rows = yellow.select("filename", F.col("tpep_pickup_datetime").alias("pickup")).unionByName(
        green.select("filename", F.col("lpep_pickup_datetime").alias("pickup")))
    start = month_start(file_month("filename"))
    rows = rows.withColumn("__start", start).withColumn(
        "__next", F.add_months(F.col("__start"), 1).cast("timestamp_ntz"))
    return rows.groupBy("filename").agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.count(F.when(F.col("pickup") < F.col("__start"), 1)).alias("earlier_rows"),
        F.count(F.when(F.col("pickup") >= F.col("__next"), 1)).alias("later_rows"))


# Jobs over a folder of input tables -------------------------------------------------------

def _y(spark, d):
    return read_table(spark, d, "yellow_tripdata")


def _g(spark, d):
    return read_table(spark, d, "green_tripdata")


def _z(spark, d):
    return read_table(spark, d, "taxi_zones")


def run_short_trips_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips picked up in [start, end) with a distance of at most ``max_distance``. Default
    parameters, tables from ``tables_dir``."""
    return short_trips_in_month(_g(spark, tables_dir))


def run_longest_trip_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup day whose longest trip under ``distance_cap`` is the longest of all days. Default
    parameters, tables from ``tables_dir``."""
    return longest_trip_day(_g(spark, tables_dir))


def run_busiest_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone name with the most pickups on ``day``; trips are grouped by the name's text. Default
    parameters, tables from ``tables_dir``."""
    return busiest_pickup_zone(_g(spark, tables_dir), _z(spark, tables_dir))


def run_top_tip_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For trips picked up in the zone named ``pickup_zone`` (by default the name of zone
    ``default_location``), the dropoff zone with the largest single tip. Default parameters,
    tables from ``tables_dir``."""
    return top_tip_dropoff_zone(_g(spark, tables_dir), _z(spark, tables_dir))


def run_trips_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per service whose pickup lies in ``year``; a service with none gives 0. Default
    parameters, tables from ``tables_dir``."""
    return trips_in_year(_y(spark, tables_dir), _g(spark, tables_dir))


def run_trips_in_year_trunc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup truncated to the year equals that year's first instant. Default
    parameters, tables from ``tables_dir``."""
    return trips_in_year_trunc(_y(spark, tables_dir))


def run_zero_fare_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose fare is exactly zero (negative zero included, NULL excluded). Default
    parameters, tables from ``tables_dir``."""
    return zero_fare_trips(_y(spark, tables_dir))


def run_count_distinct_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL pickup zone ids. Default parameters, tables from
    ``tables_dir``."""
    return count_distinct_pickup_zones(_y(spark, tables_dir))


def run_daily_max_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under ``distance_cap`` resampled to calendar days: each column's maximum taken
    separately, every day from the first to the last included. Default parameters, tables from
    ``tables_dir``."""
    return daily_max_resample(_g(spark, tables_dir))


def run_describe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column. Default
    parameters, tables from ``tables_dir``."""
    return describe_trips(_y(spark, tables_dir))


def run_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per column: ``column_name``, ``data_type`` (short lower-case form), ``non_null``
    values and total ``rows``. One pass over the data. Default parameters, tables from
    ``tables_dir``."""
    return column_profile(_y(spark, tables_dir))


def run_pickups_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per non-NULL pickup zone id. Default parameters, tables from ``tables_dir``."""
    return pickups_per_zone(_y(spark, tables_dir))


def run_max_tip_per_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest tip per non-NULL dropoff zone id. Default parameters, tables from ``tables_dir``."""
    return max_tip_per_dropoff_zone(_y(spark, tables_dir))


def run_enrich_trips_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with pickup and dropoff borough and zone names; unmatched ids give NULLs. Default
    parameters, tables from ``tables_dir``."""
    return enrich_trips_with_zones(_y(spark, tables_dir), _z(spark, tables_dir))


def run_payment_type_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw payment code over both services with its label and trip count; the label comes from
    the SQL function ``payment_type_description``, registered here. Default parameters, tables
    from ``tables_dir``."""
    return payment_type_descriptions(_y(spark, tables_dir), _g(spark, tables_dir))


def run_trip_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per service and calendar pickup day. Default parameters, tables from ``tables_dir``."""
    return trip_counts_by_day(_y(spark, tables_dir), _g(spark, tables_dir))


def run_top_k_longest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` trips with the longest recorded distance (a top-k, planned as a per-task bounded
    sort followed by one merge of at most k rows per task). Default parameters, tables from
    ``tables_dir``."""
    return top_k_longest_trips(_y(spark, tables_dir))


def run_approx_distinct_pickup_zones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trips and an estimated number of distinct pickup zones per pickup day (HyperLogLog++
    with relative standard deviation ``rsd``). Default parameters, tables from ``tables_dir``."""
    return approx_distinct_pickup_zones_per_day(_y(spark, tables_dir))


def run_approx_trip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of distance, fare and tip with rank error at most 1/accuracy
    of the count; the count is exact. Default parameters, tables from ``tables_dir``."""
    return approx_trip_quantiles(_y(spark, tables_dir))


def run_vendors_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vendors (NULL included) with a pickup day in [first, last]. Default parameters,
    tables from ``tables_dir``."""
    return vendors_in_range(_y(spark, tables_dir))


def run_vendors_in_range_timestamp_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vendors whose dropoff lies between two dates compared as timestamps, so a dropoff
    after midnight starting the last day is outside. Default parameters, tables from
    ``tables_dir``."""
    return vendors_in_range_timestamp_between(_y(spark, tables_dir))


def run_vendor_trips_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vendor's trips with a pickup day in [first, last]. Default parameters, tables from
    ``tables_dir``."""
    return vendor_trips_in_range(_y(spark, tables_dir))


def run_rows_outside_file_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, rows picked up before its month starts or after it ends. Default
    parameters, tables from ``tables_dir``."""
    return rows_outside_file_month(_y(spark, tables_dir), _g(spark, tables_dir))
