"""Data tests on the green staging model, as individual checks and as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.quality import (
    ACCEPTED_PAYMENT_TYPES,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_report,
    check_unique,
    staging_checks,
)
from fareline.plans.staging import run_stg_green_trips
from fareline.sources.tables import read_table


def run_check_unique_trip_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys occurring more than once in green staging."""
    return check_unique(run_stg_green_trips(spark, tables_dir), "trip_id")


def run_check_not_null_trip_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green staging rows without a trip key."""
    return check_not_null(run_stg_green_trips(spark, tables_dir), "trip_id")


def run_check_zone_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green staging zone ids missing from the raw zone lookup."""
    return check_relationships(run_stg_green_trips(spark, tables_dir),
                               ["pickup_location_id", "dropoff_location_id"],
                               read_table(spark, tables_dir, "taxi_zones"), "locationid",
                               "trip_id")


def run_check_payment_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green staging payment types outside the accepted codes."""
    return check_accepted_values(run_stg_green_trips(spark, tables_dir), "payment_type",
                                 ACCEPTED_PAYMENT_TYPES)


def run_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five declared tests on green staging with failure counts and warning status."""
    return check_report(staging_checks(run_stg_green_trips(spark, tables_dir),
                                       read_table(spark, tables_dir, "taxi_zones")))
