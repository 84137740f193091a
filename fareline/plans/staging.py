"""Staging models, the zone dimension and the trip fact.

Staging drops rows without a vendor, keeps one row per vendor and pickup time, adds a trip
key, renames to snake case, retypes (ids to bigint, money to ``decimal(38,9)``) and decodes
the payment type. The fact stacks both services and keeps trips whose two zones have a
known borough, adding borough and zone names for both ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fareline.functions.columns import MONEY_TYPE, decode_payment_type, money, surrogate_key
from fareline.operators.dedup import first_row_per_key
from fareline.operators.joins import bounded_broadcast
from fareline.operators.quality import check_report, staging_checks, warn_on_failures
from fareline.schemas import GREEN, YELLOW, TripService
from fareline.sources.tables import publish_view, read_table, replace_table
from fareline.storage import fresh_location

# Columns that decide which row of a (vendor, pickup time) group survives, before the rest.
DEDUP_ORDER = ["PULocationID", "DOLocationID", "payment_type", "fare_amount", "tip_amount",
               "trip_distance", "passenger_count", "tolls_amount"]

STAGING_COLUMNS = [
    "trip_id", "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]

FACT_COLUMNS = [c for c in STAGING_COLUMNS if c != "trip_type"] + [
    "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]


def _integer(df: DataFrame, name: str) -> Column:
    """An id or count as bigint; text such as '1.0' goes through a decimal and is rounded."""
    if name not in df.columns:
        return F.lit(None).cast("bigint")
    c = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return c.cast("decimal(38,0)").cast("bigint")
    return c.cast("bigint")


def _money(df: DataFrame, name: str) -> Column:
    return money(name) if name in df.columns else F.lit(None).cast(MONEY_TYPE)


def stage_trips(raw: DataFrame, svc: TripService, limit: int | None = None,
                dealt_by: str | None = None) -> DataFrame:
    """Staging model of one service's raw trips (21 columns).

    ``dealt_by`` names a column by which the rows are already dealt to tasks, all rows of a vendor
    and pickup time to the same one; they are then not shuffled again.

    ``limit`` caps the output for a quick development run; it applies after deduplication,
    so every returned row is a row of the full model.
    """
    p, d = svc.pickup_col, svc.dropoff_col
    kept = raw.where(F.col("VendorID").isNotNull())
    order = [c for c in DEDUP_ORDER if c in raw.columns]
    one = first_row_per_key(kept, ["VendorID", p] + ([dealt_by] if dealt_by else []), order)
    staged = one.select(
        surrogate_key("VendorID", p).alias("trip_id"),
        _integer(one, "VendorID").alias("vendor_id"),
        _integer(one, "RatecodeID").alias("rate_code_id"),
        _integer(one, "PULocationID").alias("pickup_location_id"),
        _integer(one, "DOLocationID").alias("dropoff_location_id"),
        F.col(p).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(d).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        _integer(one, "passenger_count").alias("passenger_count"),
        _money(one, "trip_distance").alias("trip_distance"),
        _integer(one, "trip_type").alias("trip_type"),
        _money(one, "fare_amount").alias("fare_amount"),
        _money(one, "extra").alias("extra"),
        _money(one, "mta_tax").alias("mta_tax"),
        _money(one, "tip_amount").alias("tip_amount"),
        _money(one, "tolls_amount").alias("tolls_amount"),
        _money(one, "ehail_fee").alias("ehail_fee"),
        _money(one, "improvement_surcharge").alias("improvement_surcharge"),
        _money(one, "total_amount").alias("total_amount"),
        F.coalesce(_integer(one, "payment_type"), F.lit(0).cast("bigint")).alias("payment_type"),
        decode_payment_type(_integer(one, "payment_type")).alias("payment_type_description"),
    )
    return staged.limit(limit) if limit is not None else staged


def stage_green_trips(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Green staging: ``trip_type`` and ``ehail_fee`` come from the source."""
    return stage_trips(raw, GREEN, limit)


def stage_yellow_trips(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Yellow staging: the source has no ``trip_type`` or ``ehail_fee``; both are typed NULLs."""
    return stage_trips(raw.drop("trip_type", "ehail_fee"), YELLOW, limit)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup with 'Boro' relabelled 'Green' in ``service_zone``; all rows kept."""
    return zones.select(
        F.col("locationid").cast("bigint").alias("locationid"),
        F.col("borough"), F.col("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"))


def trip_fact(green_staged: DataFrame, yellow_staged: DataFrame, dim: DataFrame,
              keep_service_type: bool = False) -> DataFrame:
    """Both services stacked (duplicates kept), restricted to trips whose pickup and dropoff
    zones have a known borough, with borough and zone of both ends (24 columns).

    The dimension is tiny and fixed in size, so both joins broadcast it and the stacked
    trips are never shuffled.
    """
    stacked = green_staged.withColumn("service_type", F.lit("Green")).unionByName(
        yellow_staged.withColumn("service_type", F.lit("Yellow")))
    known = dim.where(F.col("borough") != "Unknown")
    pick = bounded_broadcast(known.select(F.col("locationid").alias("__pu"),
                                          F.col("borough").alias("pickup_borough"),
                                          F.col("zone").alias("pickup_zone")))
    drop = bounded_broadcast(known.select(F.col("locationid").alias("__do"),
                                          F.col("borough").alias("dropoff_borough"),
                                          F.col("zone").alias("dropoff_zone")))
    fact = (stacked.join(pick, stacked["pickup_location_id"] == pick["__pu"], "inner")
            .join(drop, F.col("dropoff_location_id") == drop["__do"], "inner"))
    cols = FACT_COLUMNS + (["service_type"] if keep_service_type else [])
    return fact.select(*cols)


def build_trip_models(yellow_raw: DataFrame, green_raw: DataFrame, zones: DataFrame,
                      location: str) -> DataFrame:
    """The whole model build in dependency order.

    Publishes ``stg_green_tripdata`` and ``stg_yellow_tripdata`` as views, stores
    ``dim_zones`` and ``fact_trips`` as tables under ``location``, then runs the five staging
    tests on green staging as warnings; a failing test neither stops the build nor changes a
    table. Returns the stored fact.
    """
    green = publish_view(stage_green_trips(green_raw), "stg_green_tripdata")
    yellow = publish_view(stage_yellow_trips(yellow_raw), "stg_yellow_tripdata")
    dim = replace_table(zone_dimension(zones), f"{location}/dim_zones", "dim_zones")
    fact = replace_table(trip_fact(green, yellow, dim), f"{location}/fact_trips", "fact_trips")
    warn_on_failures(check_report(staging_checks(green, zones)))
    return fact


# Jobs over a folder of input tables -------------------------------------------------------

def run_stg_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green staging over all of ``green_tripdata``."""
    return stage_green_trips(read_table(spark, tables_dir, "green_tripdata"))


def run_stg_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow staging over all of ``yellow_tripdata``."""
    return stage_yellow_trips(read_table(spark, tables_dir, "yellow_tripdata"))


def run_stg_test_run_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow staging in development mode: at most 100 rows of the deduplicated model."""
    return stage_yellow_trips(read_table(spark, tables_dir, "yellow_tripdata"), limit=100)


def run_dim_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension, stored as a table and read back."""
    dim = zone_dimension(read_table(spark, tables_dir, "taxi_zones"))
    return replace_table(dim, fresh_location(spark, "dim_zones"), "dim_zones")


def run_fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact over both services, stored as a table and read back."""
    fact = trip_fact(run_stg_green_trips(spark, tables_dir),
                     run_stg_yellow_trips(spark, tables_dir),
                     zone_dimension(read_table(spark, tables_dir, "taxi_zones")))
    return replace_table(fact, fresh_location(spark, "fact_trips"), "fact_trips")


def run_build_trip_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full model build with data tests; returns the stored fact."""
    return build_trip_models(read_table(spark, tables_dir, "yellow_tripdata"),
                             read_table(spark, tables_dir, "green_tripdata"),
                             read_table(spark, tables_dir, "taxi_zones"),
                             fresh_location(spark, "trip_models"))
