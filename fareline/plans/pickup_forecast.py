"""Forecast of the trips that will start in each zone in every hour of a week.

A zone's expected trips a week are the mean of its past weeks, recent ones weighing more. They are
spread over the hours of the week as the zone's own trips were. Most zones have too few trips for 168
hours, so the pattern of all zones together counts as well, in the weight of ``pattern_trips`` trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.schemas import GREEN, YELLOW
from fareline.sources.tables import read_table

WEEK_HOURS = 168


def forecast_pickups(pickups: DataFrame, zones: DataFrame, start: dt.datetime,
                     half_life_weeks: float = 13, pattern_trips: float = WEEK_HOURS) -> DataFrame:
    """Expected pickups per zone of ``zones`` and hour of the seven days from ``start``, a full hour.

    ``pickups`` has a ``pickup_location_id`` and a ``pickup_datetime`` without time zone; rows from
    ``start`` on are ignored. A week counts half as much as one ``half_life_weeks`` later. Weeks in which
    no zone has a trip count as missing, not as zero, so a few stray dates do no harm. Zones without a
    past trip get 0.
    """
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"the forecast must start at a full hour, not {start}")
    first = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    ahead = (F.datediff(F.to_date("pickup_datetime"), F.to_date(first)) * 24
             + F.hour("pickup_datetime") - F.hour(first))
    weeks_ago = F.floor((-F.col("ahead") - 1) / WEEK_HOURS)
    past = (pickups.where(F.col("pickup_datetime") < first).withColumn("ahead", ahead)
            .select("pickup_location_id", F.pmod("ahead", F.lit(WEEK_HOURS)).alias("slot"),
                    F.pow(F.lit(0.5), weeks_ago / half_life_weeks).alias("weight")))
    all_weeks = past.select("weight").distinct().agg(F.sum("weight")).first()[0] or 1.0

    trips = past.groupBy("pickup_location_id", "slot").agg(F.sum("weight").alias("trips"))
    hours = zones.select(F.col("locationid").alias("pickup_location_id"),
                         F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))
    # From here on there is one row per zone and hour, however many trips there were.
    trips = hours.join(trips, ["pickup_location_id", "slot"], "left").na.fill(0.0, ["trips"])
    # Each window over a slot holds every zone once.
    zone, slot = Window.partitionBy("pickup_location_id"), Window.partitionBy("slot")
    trips = (trips.withColumn("zone_trips", F.sum("trips").over(zone))
             .withColumn("pattern", F.coalesce(F.try_divide(F.sum("trips").over(slot),
                                                            F.sum("zone_trips").over(slot)), F.lit(0.0))))
    share = ((F.col("trips") + pattern_trips * F.col("pattern"))
             / (F.col("zone_trips") + pattern_trips))
    return trips.select(
        "pickup_location_id", (first + F.make_dt_interval(hours=F.col("slot"))).alias("hour"),
        (F.col("zone_trips") / all_weeks * share).alias("expected_trips"))


def run_forecast_zone_pickups(spark: SparkSession, tables_dir: str,
                              start: dt.datetime = dt.datetime(2021, 12, 6)) -> DataFrame:
    """Pickups of both services in the week from ``start``."""
    services = [read_table(spark, tables_dir, f"{svc.name}_tripdata").select(
        F.col("PULocationID").alias("pickup_location_id"), F.col(svc.pickup_col).alias("pickup_datetime"))
        for svc in (YELLOW, GREEN)]
    return forecast_pickups(services[0].unionAll(services[1]), read_table(spark, tables_dir, "taxi_zones"),
                            start)
