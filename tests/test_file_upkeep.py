"""Reissued and damaged monthly files, changed Parquet schemas, and compaction. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from fareline.plans.damaged_files import _saved, load_damaged_files, read_damaged_lines
from fareline.plans.loading import load_files, read_raw_table
from fareline.plans.reissues import replace_file
from fareline.schemas import YELLOW
from fareline.sources.compaction import compact_partitions, merged_files, plan_compaction
from fareline.sources.files import read_parquet_by_name
from fareline.storage import input_version, partition_files
from tests.rows import ts, yellow
from tests.test_loading import line, write

A, B = line(), line(pickup="2019-01-06 09:00:00")
STRAY = line(pickup="2001-05-06 09:00:00")
JAN, FEB, MAR, APR = (f"yellow_tripdata_2019-0{month}.csv" for month in range(1, 5))


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_reissued_file_equals_loading_only_the_new_version(spark, scratch):
    only_old, only_new, later = (line(pickup=f"2019-02-0{day} 10:00:00") for day in (1, 2, 3))
    paths = [write(scratch, JAN, [A, B]),
             write(scratch, FEB, [A, STRAY, only_old, only_old]),
             write(scratch, MAR, [only_old, only_new, later]),
             write(scratch, APR, [only_old, later, B])]
    load_files(spark, paths, f"{scratch}/raw", YELLOW)
    os.mkdir(f"{scratch}/new")
    new = write(f"{scratch}/new", FEB, [line(tip="9.0"), only_new])
    got = rows(replace_file(spark, new, paths, f"{scratch}/raw"))
    fresh = load_files(spark, [paths[0], new, *paths[2:]], f"{scratch}/fresh", YELLOW)
    assert got == rows(fresh)
    assert rows(replace_file(spark, new, paths, f"{scratch}/raw")) == got
    # A trip of the old version alone is now stored from the first later file.
    held = {(r.filename, r.tpep_pickup_datetime) for r in read_raw_table(spark, f"{scratch}/raw", YELLOW).collect()}
    assert (MAR, ts(2019, 2, 1, 10)) in held and (FEB, ts(2019, 2, 2, 10)) in held
    assert not any(pickup.year == 2001 for _, pickup in held)


def test_reissued_file_ignores_later_files_that_were_never_loaded(spark, scratch):
    paths = [write(scratch, JAN, [A, B]), write(scratch, FEB, [B])]
    load_files(spark, paths[:1], f"{scratch}/raw", YELLOW)
    os.mkdir(f"{scratch}/new")
    new = write(f"{scratch}/new", JAN, [A])
    assert replace_file(spark, new, paths, f"{scratch}/raw").count() == 1


def test_damaged_lines_are_set_aside_unchanged(spark, scratch):
    short, long = A.rsplit(",", 3)[0], f"{A},x"
    bad = [line(dist="n/a"), line(pickup="2021-02-30 08:00:00"), line(payment="1.5")]
    quoted = line(vendor='"1,2"')
    paths = [write(scratch, JAN, [A, A, short, quoted, *bad]), write(scratch, FEB, [A, B, long, line(tip="")]),
             write(scratch, MAR, [])]
    for _ in range(2):
        report = load_damaged_files(spark, paths, f"{scratch}/raw", f"{scratch}/aside")
        assert rows(report) == [(JAN, 7, 3, 1, 0, 3), (FEB, 4, 1, 0, 1, 0), (MAR, 0, 0, 0, 0, 0)]
        assert rows(read_damaged_lines(spark, f"{scratch}/aside")) == sorted(
            [(short, "short", JAN), (long, "long", FEB), *((text, "bad_value", JAN) for text in bad)], key=str)


def test_damaged_files_load_like_clean_ones(spark, scratch):
    os.mkdir(f"{scratch}/clean")
    damaged = [write(scratch, JAN, [A, "?", B]), write(scratch, FEB, [B, STRAY, "1,2"])]
    clean = [write(f"{scratch}/clean", JAN, [A, B]), write(f"{scratch}/clean", FEB, [B, STRAY])]
    load_damaged_files(spark, damaged, f"{scratch}/raw", f"{scratch}/aside")
    assert rows(read_raw_table(spark, f"{scratch}/raw", YELLOW)) == rows(
        load_files(spark, clean, f"{scratch}/other", YELLOW))


def test_parquet_files_of_changed_schemas_read_as_one(spark, scratch):
    spark.sql("SELECT 1 AS ID, 2.0D AS count, 'a' AS note").write.parquet(f"{scratch}/one")
    spark.sql("SELECT 'b' AS Note, '7' AS id, 5 AS unused").write.parquet(f"{scratch}/two")
    schema = spark.createDataFrame([], "id bigint, count bigint, note string").schema
    both = read_parquet_by_name(spark, [f"{scratch}/two", f"{scratch}/one"], schema)
    assert both.schema == schema and rows(both) == [(1, 2, "a"), (7, None, "b")]
    assert rows(read_parquet_by_name(spark, [f"{scratch}/two"], schema)) == [(7, None, "b")]
    with pytest.raises(FileNotFoundError):
        read_parquet_by_name(spark, [f"{scratch}/none"], schema)


def test_values_that_a_type_cannot_hold_are_refused(spark, scratch):
    spark.sql("SELECT 1.5D AS id").write.parquet(f"{scratch}/part")
    schema = spark.createDataFrame([], "id bigint").schema
    with pytest.raises(Exception, match="not a whole number"):
        read_parquet_by_name(spark, [f"{scratch}/part"], schema).collect()


def test_files_are_grouped_up_to_the_largest_size():
    assert merged_files({"a": 60, "b": 50, "c": 40, "d": 200}, 100) == [["d"], ["a", "c"], ["b"]]
    files = [("day=1", "a", 60), ("day=1", "b", 60), ("day=2", "a", 10), ("day=2", "b", 10), ("day=3", "a", 1)]
    assert plan_compaction(files, 100) == [("day=2", "a", 0), ("day=2", "b", 0)]
    # Files that stay apart are written by different tasks.
    files = [("day=1", name, 50) for name in "abcd"]
    assert sorted(task for _, _, task in plan_compaction(files, 100)) == [0, 0, 1, 1]


def test_compaction_keeps_rows_and_single_files(spark, scratch):
    path = f"{scratch}/days"
    parts = [yellow(spark, {"tip_amount": 1.0}, {"tip_amount": 1.0}),
             yellow(spark, {"tip_amount": 2.0}, {"tpep_pickup_datetime": ts(2001, 1, 1)}),
             yellow(spark, {"tpep_pickup_datetime": None}), yellow(spark, {"tpep_pickup_datetime": None})]
    for part in parts:
        (part.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")).coalesce(1)
         .write.mode("append").partitionBy("pickup_date").parquet(path))
    stored, schema = rows(spark.read.parquet(path)), parts[0].schema
    single = [file for file in partition_files(spark, path) if "2001" in file[0]]
    report = {str(r.pickup_date): tuple(r)[1:] for r in compact_partitions(spark, path, schema).collect()}
    assert report == {"2019-01-05": (3, 2, 1), "2001-01-01": (1, 1, 1), "None": (2, 2, 1)}
    spark.catalog.refreshByPath(path)
    assert rows(spark.read.parquet(path)) == stored
    assert single == [file for file in partition_files(spark, path) if "2001" in file[0]]
    version = input_version(spark, path)
    compact_partitions(spark, path, schema)
    assert input_version(spark, path) == version


def test_files_above_the_limit_stay_apart(spark, scratch):
    path = f"{scratch}/days"
    part = yellow(spark, {}).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    for _ in range(4):
        part.coalesce(1).write.mode("append").partitionBy("pickup_date").parquet(path)
    size = partition_files(spark, path)[0][2]
    schema = part.drop("pickup_date").schema
    assert compact_partitions(spark, path, schema, max_bytes=size).first().files_after == 4
    after = compact_partitions(spark, path, schema, max_bytes=2 * size).first()
    assert after.day_rows == 4 and after.files_after < 4


def test_lines_of_damaged_files_are_saved_compressed(spark, scratch):
    saved = _saved(spark.range(3))
    assert rows(saved) == rows(spark.range(3))
    assert all(path.endswith(".zstd.parquet") for path in saved.inputFiles())
