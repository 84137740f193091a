"""Reporting marts over the trip models and raw files."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.columns import file_month
from fareline.operators.joins import add_lookup_columns, bounded_broadcast
from fareline.plans.loading import MONTH_PARTITION, deal_by_month, month_sizes
from fareline.plans.staging import run_stg_green_trips, run_stg_yellow_trips, trip_fact, zone_dimension
from fareline.sources.tables import read_table

CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
           "improvement_surcharge", "total_amount"]


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Trips, charges (exact decimal sums), mean passengers and mean distance per pickup zone,
    calendar month of pickup and service.

    ``fact`` is the trip fact with ``service_type``. Zones that share a name stay apart. One
    grouped pass, combined on the map side, so a busy zone never gathers its trips in one task.
    """
    return (fact.groupBy("pickup_location_id", "pickup_zone", "service_type",
                         F.trunc(F.to_date("pickup_datetime"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 *[F.sum(c).alias(f"sum_{c}") for c in CHARGES],
                 F.avg(F.col("passenger_count").cast("double")).alias("mean_passengers"),
                 F.avg(F.col("trip_distance").cast("double")).alias("mean_distance")))


def _trips_of_both(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """What both services record alike: service, vendor, pickup, dropoff and the zone ids."""
    def rows(trips: DataFrame, service: str, prefix: str) -> DataFrame:
        return trips.select(F.lit(service).alias("service"), F.col("VendorID").alias("vendor"),
                            F.col(f"{prefix}_pickup_datetime").alias("pickup"),
                            F.col(f"{prefix}_dropoff_datetime").alias("dropoff"),
                            F.col("PULocationID").cast("bigint").alias("pickup_location_id"),
                            F.col("DOLocationID").cast("bigint").alias("dropoff_location_id"))
    return rows(yellow, "yellow", "tpep").union(rows(green, "green", "lpep"))


def zone_travel_times(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Usual (median) and slow (90th percentile) trip seconds from each zone to each other one.

    Both are durations that occur. Tasks reduce a pair of zones to counts per duration before the
    shuffle, so a busy pair costs as many values as it has different durations.
    """
    seconds = (F.col("dropoff") - F.col("pickup")).cast("interval second").cast("decimal(20,6)")
    times = (_trips_of_both(yellow, green)
             .where("dropoff_location_id is not null and dropoff > pickup")
             .withColumn("seconds", seconds.cast("double"))
             .groupBy("pickup_location_id", "dropoff_location_id")
             .agg(F.count(F.lit(1)).alias("trips"),
                  F.expr("percentile_disc(0.5) within group (order by seconds)")
                  .alias("median_seconds"),
                  F.expr("percentile_disc(0.9) within group (order by seconds)")
                  .alias("p90_seconds")))
    for end in ("pickup", "dropoff"):
        times = add_lookup_columns(times, zones, f"{end}_location_id", "locationid",
                                   {"zone": f"{end}_zone"})
    return times.select("pickup_location_id", "dropoff_location_id", "pickup_zone",
                        "dropoff_zone", "trips", "median_seconds", "p90_seconds")


def peak_trips_in_progress(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Per service and day, the most trips under way at one moment and the first such moment.

    Repeated and corrected rows of a trip count once. Pickups and dropoffs are summed per moment;
    each day then starts from the trips that earlier days left under way, so days are counted
    side by side and only one row per day takes part in the sum over all days.
    """
    trips = _trips_of_both(yellow, green).where("dropoff > pickup").withColumn(
        MONTH_PARTITION, F.date_format("pickup", "yyyy-MM"))
    # Dealt out first, so that no task has to remember all trips of a large file to drop repeats.
    trips = deal_by_month(trips, month_sizes(trips), "pickup").distinct()
    changes = (trips.select("service", F.inline(F.array(
        F.struct(F.col("pickup").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("change")))))
        .groupBy("service", "at").agg(F.sum("change").alias("change"))
        .withColumn("day", F.to_date("at")).checkpoint())
    days = Window.partitionBy("service").orderBy("day")
    daily = (changes.groupBy("service", "day").agg(F.sum("change").alias("net"))
             .withColumns({"left": F.sum("net").over(days), "next": F.lead("day").over(days)}))
    starts = daily.select("service", "day", (F.col("left") - F.col("net")).alias("change")).union(
        # Days without a pickup or dropoff that a long trip passes through.
        daily.where("left > 0 and next > date_add(day, 1)").select(
            "service", F.explode(F.expr("sequence(date_add(day, 1), date_sub(next, 1))")), "left"))
    within = Window.partitionBy("service", "day").orderBy("at")
    return (changes.unionByName(starts.withColumn("at", F.col("day").cast("timestamp_ntz")))
            .withColumn("under_way", F.sum("change").over(within))
            .groupBy("service", "day")
            .agg(F.min(F.struct((-F.col("under_way")).alias("n"), "at")).alias("peak"))
            .where("peak.n < 0")
            .select("service", "day", (-F.col("peak.n")).alias("peak_trips"),
                    F.col("peak.at").alias("peak_time")))


def compare_partition_grains(yellow: DataFrame, green: DataFrame, limit: int = 4000) -> DataFrame:
    """How many partitions each trip table would have by hour, day, month and year of pickup,
    the row counts of the fullest and emptiest, and how many more the ``limit`` leaves.

    Warns when a table's daily partitions reach nine tenths of the limit. Trips are counted per
    hour once; the coarser grains add up those counts.
    """
    grains = ["hour", "day", "month", "year"]
    hours = (_trips_of_both(yellow, green).where("pickup is not null")
             .groupBy("service", F.date_trunc("hour", "pickup").cast("timestamp_ntz").alias("hour"))
             .agg(F.count(F.lit(1)).alias("rows")))
    periods = hours.select("service", "rows", F.inline(F.array(*[
        F.struct(F.lit(grain).alias("grain"),
                 F.date_trunc(grain, "hour").cast("timestamp_ntz").alias("period"))
        for grain in grains]))).groupBy("service", "grain", "period").agg(F.sum("rows").alias("rows"))
    found = periods.groupBy("service", "grain").agg(
        F.count(F.lit(1)).alias("partitions"), F.max("rows").alias("largest_rows"),
        F.min("rows").alias("smallest_rows"))
    wanted = yellow.sparkSession.createDataFrame(
        [(service, grain) for service in ("yellow", "green") for grain in grains],
        "service string, grain string")
    compared = (wanted.join(found, ["service", "grain"], "left").fillna(0, "partitions")
                .withColumn("partitions_left", F.lit(limit) - F.col("partitions")).checkpoint())
    for row in compared.where("grain = 'day'").where(F.col("partitions") >= 0.9 * limit).collect():
        warnings.warn(f"{row.service} trips fill {row.partitions} daily partitions; "
                      f"a table may have {limit}", stacklevel=2)
    return compared


def trip_anomalies_by_file(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Per source file, how many rows carry each kind of dirt: dropoff before pickup, zero
    duration, zero distance, a negative total, no vendor, a pickup zone missing from the
    lookup. One pass over both tables after a broadcast of the lookup's ids."""
    rows = yellow.select("filename", "VendorID", "PULocationID", "trip_distance", "total_amount",
                         F.col("tpep_pickup_datetime").alias("pickup"),
                         F.col("tpep_dropoff_datetime").alias("dropoff")).unionByName(
        green.select("filename", "VendorID", "PULocationID", "trip_distance", "total_amount",
                     F.col("lpep_pickup_datetime").alias("pickup"),
                     F.col("lpep_dropoff_datetime").alias("dropoff")))
    ids = bounded_broadcast(zones.select(F.col("locationid").alias("__zone")).distinct())
    flagged = rows.join(ids, rows["PULocationID"] == ids["__zone"], "left")

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return flagged.groupBy("filename").agg(
        F.count(F.lit(1)).alias("file_rows"),
        count_if(F.col("dropoff") < F.col("pickup")).alias("dropoff_before_pickup"),
        count_if(F.col("dropoff") == F.col("pickup")).alias("zero_duration"),
        count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        count_if(F.col("total_amount") < 0).alias("negative_total"),
        count_if(F.col("VendorID").isNull()).alias("missing_vendor"),
        count_if(F.col("PULocationID").isNotNull() & F.col("__zone").isNull())
        .alias("unknown_pickup_zone"))


def pickup_lag_by_file(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Per source file, rows by how many calendar months their pickup lies from the month the
    file is named for (0 for the file's own month, -1 for the month before, and so on).

    It sizes how far back a reload must look for fingerprints: the insert-only merge
    compares a file's rows with the months they were picked up in, not the file's month.
    """
    rows = yellow.select("filename", F.col("tpep_pickup_datetime").alias("pickup")).unionByName(
        green.select("filename", F.col("lpep_pickup_datetime").alias("pickup")))
    file_start = F.to_date(F.concat(file_month("filename"), F.lit("-01")))
    lag = F.months_between(F.trunc(F.to_date("pickup"), "month"), file_start).cast("int")
    return rows.groupBy("filename", lag.alias("month_lag")).agg(F.count(F.lit(1)).alias("rows"))


def run_monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = trip_fact(run_stg_green_trips(spark, tables_dir), run_stg_yellow_trips(spark, tables_dir),
                     zone_dimension(read_table(spark, tables_dir, "taxi_zones")),
                     keep_service_type=True)
    return monthly_zone_revenue(fact)


def run_pickup_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_lag_by_file(read_table(spark, tables_dir, "yellow_tripdata"),
                              read_table(spark, tables_dir, "green_tripdata"))


def run_trip_anomalies_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_anomalies_by_file(read_table(spark, tables_dir, "yellow_tripdata"),
                                  read_table(spark, tables_dir, "green_tripdata"),
                                  read_table(spark, tables_dir, "taxi_zones"))


def run_zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_travel_times(read_table(spark, tables_dir, "yellow_tripdata"),
                             read_table(spark, tables_dir, "green_tripdata"),
                             read_table(spark, tables_dir, "taxi_zones"))


def run_peak_trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_trips_in_progress(read_table(spark, tables_dir, "yellow_tripdata"),
                                  read_table(spark, tables_dir, "green_tripdata"))


def run_compare_partition_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_partition_grains(read_table(spark, tables_dir, "yellow_tripdata"),
                                    read_table(spark, tables_dir, "green_tripdata"))
