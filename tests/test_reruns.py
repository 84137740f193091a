"""Work that spans several runs: interrupted loads, old files, changed inputs, stored results.
All rows and request bodies are made up."""

import gzip
import os

import pytest

from fareline.ml.requests import instances, parse_requests
from fareline.plans.loading import (
    LOAD_LOG,
    load_audit,
    load_available_months,
    load_files,
    pending_months,
)
from fareline.plans.warehouse import run_partition_stats, run_write_trips_partitioned
from fareline.schemas import YELLOW
from fareline.sources.files import (
    convert_csv_to_parquet, header_lines, read_csv_by_name, register_external_table)
from fareline.storage import child_names, input_version, lasting_folder, latest_copy
from fareline.streaming.trip_files import start_trip_file_stream
from tests.rows import yellow
from tests.test_loading import A, B, C, rows_of, write
from tests.test_streaming import _arrive


def test_load_interrupted_midway_equals_a_clean_one(spark, scratch):
    january = write(scratch, "yellow_tripdata_2019-01.csv", [A, A, B])
    clean = load_files(spark, [january], os.path.join(scratch, "clean"), YELLOW)
    raw = os.path.join(scratch, "raw")
    load_files(spark, [], raw, YELLOW)
    stored = spark.read.parquet(os.path.join(scratch, "clean"))
    stored.limit(1).write.mode("append").partitionBy("pickup_month").parquet(raw)
    assert LOAD_LOG not in os.listdir(raw)
    assert rows_of(load_files(spark, [january], raw, YELLOW)) == rows_of(clean)


def test_backfill_goes_on_past_absent_months(spark, scratch):
    landing, raw = os.path.join(scratch, "landing"), os.path.join(scratch, "raw")
    os.makedirs(landing)

    def run():
        rows = load_available_months(spark, landing, {"yellow": raw}, "2019-01", "2019-03")
        return [(r.month, r.status, r.stored_rows) for r in rows.orderBy("month").collect()]

    write(landing, "yellow_tripdata_2019-01.csv", [A, A, B])
    assert run() == [("2019-01", "loaded", 3), ("2019-02", "absent", 0), ("2019-03", "absent", 0)]
    write(landing, "yellow_tripdata_2019-03.csv.gz", [A, C])
    expected = [("2019-01", "skipped", 3), ("2019-02", "absent", 0)]
    assert run() == [*expected, ("2019-03", "loaded", 1)]
    assert run() == [*expected, ("2019-03", "skipped", 1)]


def test_stream_reads_files_older_than_those_it_has_seen(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    raw, checkpoint = os.path.join(scratch, "raw"), os.path.join(scratch, "checkpoint")
    _arrive(write(scratch, "yellow_tripdata_2019-02.csv", [C]), landing, 10_000_000)
    start_trip_file_stream(spark, landing, raw, checkpoint, YELLOW).awaitTermination()
    _arrive(write(scratch, "yellow_tripdata_2019-01.csv", [A]), landing, 10_000_000 - 864_000)
    start_trip_file_stream(spark, landing, raw, checkpoint, YELLOW).awaitTermination()
    assert spark.read.parquet(raw).count() == 2


def test_stored_table_follows_its_input_and_keeps_its_name(spark, scratch):
    path = os.path.join(scratch, "yellow_tripdata.parquet")
    yellow(spark, {}).write.parquet(path)
    run_write_trips_partitioned(spark, scratch)
    yellow(spark, {}, {}, {}).write.mode("overwrite").parquet(path)
    assert run_partition_stats(spark, scratch).collect()[0]["total_rows"] == 3
    run_write_trips_partitioned(spark, scratch)
    folder = lasting_folder(spark, "yellow_tripdata_partitioned", scratch)
    assert len(child_names(spark, folder)) == 2
    assert spark.read.parquet(latest_copy(spark, folder)).count() == 3


@pytest.mark.parametrize("body, reason, count", [
    ('{"instances": [1, {"trip_distance": 2.5}]}', None, 2),
    ('{"instances": [{}]} and more', "invalid_json", 0),
    ("{'instances': [{}]}", "invalid_json", 0),
    ("", "invalid_json", 0),
    ("1, 2", "invalid_json", 0),
    ("null", "no_instances", 0),
    ('{"inputs": [{}]}', "no_instances", 0),
    ('{"instances": []}', "empty_instances", 0),
])
def test_request_bodies(spark, body, reason, count):
    parsed = parse_requests(spark.createDataFrame([(1, body)], "request_id long, body string"))
    assert parsed.first()["reason"] == reason
    assert instances(parsed).count() == count


def test_conversion_notices_a_file_that_became_empty(spark, scratch):
    out = os.path.join(scratch, "out")
    path = write(scratch, "yellow_tripdata_2019-06.csv", [A])
    assert convert_csv_to_parquet(spark, [path], out).count() == 1
    write(scratch, "yellow_tripdata_2019-06.csv", [])
    with pytest.raises(ValueError, match="2019-06"):
        convert_csv_to_parquet(spark, [path], out)


def test_external_table_reads_overlaps_across_folders_once(spark, scratch):
    for year in ("2019", "2020"):
        yellow(spark, {}).write.parquet(f"{scratch}/{year}/trips.parquet")
    view = register_external_table(spark, "overlapping", [
        f"{scratch}/*/trips.parquet", f"{scratch}/2019/trips.parquet"])
    assert view.count() == 2


def test_external_table_understands_sets_in_patterns(spark, scratch):
    for folder in ("a", "b"):
        for month in range(1, 5):
            yellow(spark, {}).write.parquet(f"{scratch}/{folder}/2019-0{month}.parquet")
    view = register_external_table(spark, "sets", [
        f"{scratch}/a/2019-0[1-3].parquet", f"{scratch}/*/2019-0[2-4].parquet"])
    assert view.count() == 7


def jobs_started(spark, action):
    """Number of Spark jobs that ``action`` starts."""
    spark.sparkContext.setJobGroup("counted", "jobs of one test")
    try:
        action()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_headers_and_changed_files_are_found_without_spark_jobs(spark, scratch):
    lines = {"a.csv": "x,y", "b.csv.gz": "y,x", "empty.csv": None}
    for name, line in lines.items():
        with (gzip.open if name.endswith("gz") else open)(os.path.join(scratch, name), "wt") as f:
            f.write(f"{line}\n1,2\n" if line else "")
    found = {}
    assert jobs_started(spark, lambda: found.update(header_lines(spark, [scratch]))) == 0
    assert {os.path.basename(path): line for path, line in found.items()} == {
        "a.csv": "x,y", "b.csv.gz": "y,x"}
    rows = read_csv_by_name(spark, [scratch], types={}).select("x", "y").collect()
    assert sorted(map(tuple, rows)) == [("1", "2"), ("2", "1")]

    versions = []
    assert jobs_started(spark, lambda: versions.append(input_version(spark, scratch))) == 0
    with open(os.path.join(scratch, "a.csv"), "a") as f:
        f.write("3,4\n")
    assert input_version(spark, scratch) != versions[0]


def test_pending_months_look_at_each_service_alone(spark):
    table = yellow(spark, {"filename": "yellow_tripdata_2019-01.csv"})
    pending = pending_months(spark, {"yellow": table.limit(0), "green": table}, "2019-01", "2019-01")
    assert {r["service"] for r in pending.collect()} == {"yellow", "green"}


def test_audit_lists_files_without_rows(spark, scratch):
    raw = os.path.join(scratch, "raw")
    path = write(scratch, "yellow_tripdata_2019-03.csv", [])
    load_files(spark, [path], raw, YELLOW)
    row = load_audit(spark, {"yellow": [path]}, {"yellow": raw}).first()
    assert (row["file_rows"], row["stored_rows"], row["landed"]) == (0, 0, False)
    assert row["file_bytes"] > 0
