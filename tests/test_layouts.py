"""Stored layouts: day partitions, clustering, per-period rewrites, pruning."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareline.plans import analytics
from fareline.sources.layouts import (
    partition_stats,
    read_day_range,
    write_by_day,
    write_periods,
)
from fareline.functions.columns import file_month
from fareline.sources.tables import read_table


@pytest.fixture(scope="module")
def trips(spark, sf01):
    return read_table(spark, sf01, "yellow_tripdata")


@pytest.fixture(scope="module")
def stored(spark, trips):
    import tempfile
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    part = write_by_day(trips, f"{base}/by_day", "tpep_pickup_datetime")
    clus = write_by_day(trips, f"{base}/clustered", "tpep_pickup_datetime", cluster_by=["VendorID"])
    return base, part, clus


def test_round_trip_equals_input_plus_day(trips, stored):
    _, part, clus = stored
    want = trips.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0
    assert clus.exceptAll(want).count() == 0 and part.count() == trips.count()


def test_partitions_hold_only_their_day(stored):
    base, _, _ = stored
    folders = glob.glob(f"{base}/by_day/pickup_date=*")
    assert any("2088" in f or "2002" in f or "2008" in f or "2009" in f for f in folders)
    for folder in folders[:50]:
        day = folder.split("=")[-1]
        for f in glob.glob(f"{folder}/*.parquet"):
            col = pq.read_table(f, columns=["tpep_pickup_datetime"]).column(0).to_pylist()
            assert all(str(v.date()) == day for v in col)


def test_clustered_files_are_sorted_by_key(stored):
    base, _, _ = stored
    for f in glob.glob(f"{base}/clustered/pickup_date=*/*.parquet")[:200]:
        keys = pq.read_table(f, columns=["VendorID"]).column(0).to_pylist()
        nulls_first = [(k is not None, k if k is not None else 0) for k in keys]
        assert nulls_first == sorted(nulls_first)


def test_same_answers_on_every_layout(trips, stored):
    _, part, clus = stored
    for table in (part, clus):
        assert (analytics.vendor_trips_in_range(table).collect()
                == analytics.vendor_trips_in_range(trips).collect())
        assert (sorted(map(tuple, analytics.vendors_in_range(table).collect()), key=str)
                == sorted(map(tuple, analytics.vendors_in_range(trips).collect()), key=str))


def test_day_range_read_prunes_partitions(stored):
    _, part, _ = stored
    june = read_day_range(part, "2019-06-01", "2019-06-30")
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    with pytest.raises(ValueError):
        read_day_range(part, None, None, require_range=True)
    assert read_day_range(part, None, None, require_range=False).count() == part.count()


def test_partition_stats_sum_to_rows(stored):
    _, part, _ = stored
    stats = partition_stats(part, "t").collect()
    assert sum(r["total_rows"] for r in stats) == part.count()
    assert [r["total_rows"] for r in stats] == sorted((r["total_rows"] for r in stats), reverse=True)


def test_period_rewrite_replaces_only_its_period(spark, trips, scratch):
    path = os.path.join(scratch, "by_month")
    write_periods(trips, path, file_month("filename"))
    march = trips.where(F.col("filename") == "yellow_tripdata_2020-03.csv")
    stored = write_periods(march, path, file_month("filename"))
    assert stored.count() == trips.count()
    assert stored.where(F.col("month") == "2020-03").count() == march.count()


def test_partition_sizes_agree_with_stats_and_storage(stored):
    from fareline.sources.layouts import partition_sizes
    base, part, _ = stored
    sizes = {r["partition_id"]: r for r in partition_sizes(part).collect()}
    stats = {r["partition_id"]: r["total_rows"] for r in partition_stats(part, "t").collect()}
    assert {k: v["total_rows"] for k, v in sizes.items()} == stats
    some = next(iter(sizes))
    folder = f"{base}/by_day/pickup_date={some[:4]}-{some[4:6]}-{some[6:]}"
    files = glob.glob(f"{folder}/*.parquet")
    assert sizes[some]["files"] == len(files)
    assert sizes[some]["total_bytes"] == sum(os.path.getsize(f) for f in files)
    assert all(r["small_partition"] for r in sizes.values())
