"""Where the source rows go on their way into the trip fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.joins import bounded_broadcast
from fareline.plans.loading import content_digest
from fareline.plans.staging import DEDUP_ORDER, zone_dimension
from fareline.schemas import GREEN, YELLOW, TripService
from fareline.sources.tables import read_table


def trace_trips(raw: DataFrame, zones: DataFrame, svc: TripService) -> DataFrame:
    """Count every row of one service's trips under exactly one outcome, per pickup month.

    Rows without a vendor are left out of the fact. Of the others, those with one vendor and pickup
    time become a single row: exact repeats count as repeated, other trips as merged. The row that
    stays is in the fact if both its zones have a known borough.

    Rows are compared through a digest, so the shuffles carry keys and counts, not whole rows, and a
    frequent vendor and pickup time is reduced in each task first.
    """
    # Staging keeps the row that sorts first, by its two zones before anything else.
    kept = F.min(F.struct(*DEDUP_ORDER[:2])).alias("kept")
    content = content_digest(raw, [c for c in raw.columns if c != "filename"]).alias("content")
    group = ["VendorID", F.col(svc.pickup_col).alias("pickup")]
    groups = (raw.groupBy(*group, content).agg(F.count(F.lit(1)).alias("n"), kept)
              .groupBy("VendorID", "pickup")
              .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("contents"),
                   F.min("kept").alias("kept")))
    known = bounded_broadcast(zone_dimension(zones).where("borough != 'Unknown'")
                              .select(F.col("locationid").alias("zone")).distinct())
    groups = groups.select("*", *(F.col("kept")[name].cast("bigint").alias(f"zone_{i}")
                                  for i, name in enumerate(DEDUP_ORDER[:2])))
    for i in range(2):
        groups = groups.join(known.select(F.col("zone").alias(f"known_{i}")),
                             F.col(f"zone_{i}") == F.col(f"known_{i}"), "left")
    vendor = F.col("VendorID").isNotNull()
    in_fact = F.col("known_0").isNotNull() & F.col("known_1").isNotNull()

    def total(name: str, value: Column, when: Column | None = None) -> Column:
        counted = value if when is None else F.when(when, value).otherwise(0)
        return F.sum(counted).cast("bigint").alias(name)

    n, contents, one = F.col("n"), F.col("contents"), F.lit(1)
    return groups.groupBy(F.lit(svc.name).alias("service"),
                          F.date_format("pickup", "yyyy-MM").alias("pickup_month")).agg(
        total("source_rows", n), total("no_vendor_rows", n, ~vendor),
        total("repeated_rows", n - contents, vendor), total("merged_rows", contents - 1, vendor),
        total("unknown_zone_rows", one, vendor & ~in_fact), total("fact_rows", one, vendor & in_fact))


def run_trace_trips_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of all rows of both services, by pickup month."""
    zones = read_table(spark, tables_dir, "taxi_zones")
    return trace_trips(read_table(spark, tables_dir, "yellow_tripdata"), zones, YELLOW).union(
        trace_trips(read_table(spark, tables_dir, "green_tripdata"), zones, GREEN))
