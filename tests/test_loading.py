"""Incremental loads over small hand-written monthly CSV files (all rows made up)."""

import gzip
import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from fareline.plans import loading
from fareline.plans.loading import (
    fingerprint_conflicts,
    load_audit,
    load_files,
    pending_months,
    with_row_fingerprint,
)
from fareline.schemas import YELLOW, YELLOW_SOURCE_COLUMNS
from fareline.sources.files import (
    convert_csv_to_parquet,
    read_csv_by_name,
    read_csv_positional,
    register_external_table,
)
from tests.rows import yellow

HEADER = ",".join(YELLOW_SOURCE_COLUMNS)


def line(vendor="1", pickup="2019-01-05 08:00:00", dropoff="2019-01-05 08:20:00", pu="1",
         do="2", fare="12.5", tip="2.0", dist="2.5", payment="1"):
    values = [vendor, pickup, dropoff, "1", dist, "1", "N", pu, do, payment, fare, "0.5", "0.5",
              tip, "0.0", "0.3", "15.8", "2.5"]
    return ",".join(values)


def write(folder, name, lines, header=HEADER):
    path = os.path.join(folder, name)
    text = "\n".join([header, *lines]) + "\n"
    if name.endswith(".gz"):
        with gzip.open(path, "wt") as fh:
            fh.write(text)
    else:
        with open(path, "w") as fh:
            fh.write(text)
    return path


A = line()
B = line(pickup="2019-01-06 09:00:00", dropoff="2019-01-06 09:10:00")
C = line(pickup="2019-02-02 10:00:00", dropoff="2019-02-02 10:30:00")
A_TIP_FIXED = line(tip="3.0")
DECEMBER = line(pickup="2018-12-31 23:50:00", dropoff="2019-01-01 00:10:00")


@pytest.fixture
def files(scratch):
    jan = write(scratch, "yellow_tripdata_2019-01.csv", [A, A, B, DECEMBER])
    feb = write(scratch, "yellow_tripdata_2019-02.csv", [A_TIP_FIXED, C])
    return jan, feb


def rows_of(df):
    return sorted((r["filename"], r["unique_row_id"], r["tip_amount"]) for r in df.collect())


def test_repeats_in_file_stay_and_resent_rows_are_dropped(spark, files, scratch):
    raw = load_files(spark, list(files), os.path.join(scratch, "raw"), YELLOW)
    got = rows_of(raw)
    assert len(got) == 5
    assert sum(1 for r in got if r[0].endswith("2019-01.csv")) == 4
    assert [r[2] for r in got if r[0].endswith("2019-02.csv")] == [2.0]
    assert set(raw.columns) == set(YELLOW.raw_schema.names)


def test_loading_twice_equals_once_and_month_by_month(spark, files, scratch):
    once = load_files(spark, list(files), os.path.join(scratch, "a"), YELLOW)
    again = load_files(spark, list(files), os.path.join(scratch, "a"), YELLOW, skip_loaded=False)
    stepwise = os.path.join(scratch, "b")
    for f in files:
        load_files(spark, [f], stepwise, YELLOW)
    by_month = load_files(spark, [], stepwise, YELLOW)
    assert rows_of(once) == rows_of(again) == rows_of(by_month)


def test_late_pickup_is_loaded_under_its_file(spark, files, scratch):
    raw = load_files(spark, [files[0]], os.path.join(scratch, "raw"), YELLOW)
    late = raw.where(F.col("tpep_pickup_datetime") < "2019-01-01").collect()
    assert len(late) == 1 and late[0]["filename"] == "yellow_tripdata_2019-01.csv"


def test_fingerprint_text(spark, scratch):
    path = write(scratch, "yellow_tripdata_2019-03.csv",
                 [line(fare="12.0", dist="100.0"), line(vendor="", fare="", dist="0.0")])
    raw = load_files(spark, [path], os.path.join(scratch, "raw"), YELLOW)
    want = {hashlib.md5(("1" + "2019-01-05 08:00:00" + "2019-01-05 08:20:00" + "12" + "12" + "100")
                        .encode()).hexdigest(),
            hashlib.md5(("" + "2019-01-05 08:00:00" + "2019-01-05 08:20:00" + "12" + "" + "0")
                        .encode()).hexdigest()}
    assert {r["unique_row_id"] for r in raw.collect()} == want


def test_bad_value_fails_the_positional_read_even_when_not_selected(spark, scratch):
    path = write(scratch, "yellow_tripdata_2019-04.csv", [line(tip="abc")])
    df = read_csv_positional(spark, [path], YELLOW.load_schema)
    with pytest.raises(Exception):
        df.select("VendorID").collect()


def test_by_name_read_binds_headers_and_types(spark, scratch):
    header = ",".join(reversed(YELLOW_SOURCE_COLUMNS)) + ",extra_note"
    values = list(reversed(line(vendor="1.0").split(","))) + ["hello"]
    path = write(scratch, "yellow_tripdata_2019-05.csv.gz", [",".join(values)], header=header)
    row = read_csv_by_name(spark, [path]).collect()[0]
    assert row["VendorID"] == 1 and row["fare_amount"] == 12.5 and row["extra_note"] == "hello"
    bad = write(scratch, "bad.csv", [line(vendor="abc")])
    with pytest.raises(Exception):
        read_csv_by_name(spark, [bad]).collect()


def test_conversion_refuses_files_without_rows(spark, scratch):
    good = write(scratch, "yellow_tripdata_2019-06.csv.gz", [A, B])
    empty = write(scratch, "yellow_tripdata_2019-07.csv.gz", [])
    out = os.path.join(scratch, "out")
    with pytest.raises(ValueError, match="2019-07"):
        convert_csv_to_parquet(spark, [good, empty], out)
    written = spark.read.parquet(out)
    assert {r[0] for r in written.select("parquet_file").distinct().collect()} == {
        "yellow_tripdata_2019-06.parquet"}
    assert written.count() == 2


def test_external_table_sees_new_files_and_reads_overlaps_once(spark, scratch):
    t = yellow(spark, {})
    t.write.parquet(os.path.join(scratch, "yellow_tripdata_2019-01.parquet"))
    view = register_external_table(spark, "ext_test", [
        f"{scratch}/yellow_tripdata_2019-*.parquet", f"{scratch}/yellow_tripdata_*-01.parquet"])
    assert view.count() == 1
    t.union(t).write.parquet(os.path.join(scratch, "yellow_tripdata_2020-01.parquet"))
    assert spark.table("ext_test").count() == 3


def test_pending_months(spark):
    loaded = {"yellow": yellow(spark, {"filename": "yellow_tripdata_2019-02.csv"})}
    got = {(r["service"], r["month"]) for r in pending_months(spark, loaded, "2019-01", "2019-03").collect()}
    assert got == {("yellow", "2019-01"), ("yellow", "2019-03")}
    assert pending_months(spark, loaded, "2019-05", "2019-01").count() == 0


def test_conflicts_ignore_exact_repeats(spark):
    y = yellow(spark, {}, {}, {"tip_amount": 9.0}, {"tpep_pickup_datetime": __import__("datetime").datetime(2019, 1, 7)},
               {"tpep_pickup_datetime": __import__("datetime").datetime(2019, 1, 7),
                "filename": "yellow_tripdata_2019-02.csv"})
    rows = fingerprint_conflicts(y, YELLOW).collect()
    assert [(r["rows"], r["variants"]) for r in rows] == [(3, 2)]


def test_audit_counts(spark, files, scratch):
    raw = os.path.join(scratch, "raw")
    load_files(spark, list(files), raw, YELLOW)
    audit = {r["file_name"]: r for r in load_audit(spark, {"yellow": list(files)}, {"yellow": raw}).collect()}
    jan, feb = audit["yellow_tripdata_2019-01.csv"], audit["yellow_tripdata_2019-02.csv"]
    assert (jan["file_rows"], jan["stored_rows"], jan["duplicate_rows"], jan["landed"]) == (4, 4, 1, True)
    assert (feb["file_rows"], feb["stored_rows"], feb["duplicate_rows"]) == (2, 1, 0)
    assert jan["file_bytes"] > 0
    assert with_row_fingerprint(yellow(spark, {}), YELLOW).count() == 1


def test_lenient_read_turns_bad_values_into_nulls(spark, scratch):
    bad = write(scratch, "lenient.csv", [line(vendor="abc", fare="x"), line(vendor="2.0")])
    rows = read_csv_by_name(spark, [bad], strict=False).orderBy("VendorID").collect()
    assert [r["VendorID"] for r in rows] == [None, 2]
    assert rows[0]["fare_amount"] is None


def test_replace_table_renames_and_types_by_position(spark, scratch):
    from fareline.sources.tables import replace_table
    df = spark.createDataFrame([(1, "12.75")], "a int, b string")
    out = replace_table(df, os.path.join(scratch, "t"), columns=[("id", "bigint"), ("fare", "decimal(38,9)")])
    assert out.dtypes == [("id", "bigint"), ("fare", "decimal(38,9)")]
    assert float(out.collect()[0]["fare"]) == 12.75


def test_files_with_different_header_orders_bind_by_name(spark, scratch):
    first = write(scratch, "yellow_tripdata_2019-08.csv.gz", [line(fare="7.5", tip="1.5")])
    names = YELLOW_SOURCE_COLUMNS[::-1]
    values = line(fare="8.5", tip="2.5").split(",")[::-1]
    second = write(scratch, "yellow_tripdata_2019-09.csv.gz", [",".join(values)],
                   header=",".join(names))
    no_tip = [c for c in YELLOW_SOURCE_COLUMNS if c != "tip_amount"]
    third_values = [v for c, v in zip(YELLOW_SOURCE_COLUMNS, line(fare="9.5").split(","))
                    if c != "tip_amount"]
    third = write(scratch, "yellow_tripdata_2019-10.csv.gz", [",".join(third_values)],
                  header=",".join(no_tip))
    rows = read_csv_by_name(spark, [first, second, third]).orderBy("fare_amount").collect()
    assert [(r["fare_amount"], r["tip_amount"]) for r in rows] == [(7.5, 1.5), (8.5, 2.5), (9.5, None)]


def test_conversion_handles_files_with_different_headers(spark, scratch):
    first = write(scratch, "yellow_tripdata_2019-11.csv.gz", [A])
    names = YELLOW_SOURCE_COLUMNS[::-1]
    second = write(scratch, "yellow_tripdata_2019-12.csv.gz", [",".join(C.split(",")[::-1])],
                   header=",".join(names))
    out = convert_csv_to_parquet(spark, [first, second], os.path.join(scratch, "out"))
    got = {r["parquet_file"]: r["fare_amount"] for r in out.collect()}
    assert got == {"yellow_tripdata_2019-11.parquet": 12.5, "yellow_tripdata_2019-12.parquet": 12.5}


def test_conflicts_treat_negative_zero_as_zero(spark):
    y = yellow(spark, {"extra": 0.0}, {"extra": -0.0}, {"extra": None})
    rows = fingerprint_conflicts(y, YELLOW).collect()
    assert [(r["rows"], r["variants"]) for r in rows] == [(3, 2)]


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return [line for line in plan.splitlines() if re.search(r"\bExchange\b", line)]


def test_earliest_file_rows_take_one_shuffle_in_bounded_shares(spark, monkeypatch):
    monkeypatch.setattr(loading, "ROWS_PER_SHARE", 3)
    rows = [(f"{i % 10:032x}", "2019-01" if i % 10 < 7 else None, 201901 + i // 10 % 3, i) for i in range(60)]
    batch = spark.createDataFrame(rows, "unique_row_id string, pickup_month string, __file_month int, n int")
    first = loading.first_file_rows(batch)
    assert len(shuffles(first)) == 1
    assert sorted(r.n for r in first.collect()) == [*range(10), *range(30, 40)]
    assert {r.unique_row_id for r in first.collect()} == {r[0] for r in rows}


@pytest.mark.parametrize("few", [1_000_000, 0])
def test_unseen_rows_shuffle_only_fingerprints_while_few_repeat(spark, monkeypatch, few):
    monkeypatch.setattr(loading, "DEFAULT_BROADCAST_ROWS", few)
    schema = "unique_row_id string, pickup_month string, __file_month int"
    rows = [(f"{i % 10:032x}", "2019-01" if i % 10 < 7 else None, 201901 + i // 10 % 3, i) for i in range(60)]
    batch = spark.createDataFrame(rows, f"{schema}, n int")
    known = spark.createDataFrame([(f"{i:032x}", "2019-01", 0) for i in (2, 3, 77)], schema)
    unseen = loading.unseen_rows(batch, known)
    assert sorted(r.n for r in unseen.collect()) == sorted({*range(10), *range(30, 40)} - {2, 3, 32, 33})
    assert len([line for line in shuffles(unseen) if "Broadcast" not in line]) == (0 if few else 1)


def test_audit_deals_fingerprints_out_before_counting_them(spark, scratch):
    path = write(scratch, "yellow_tripdata_2019-01.csv", [A, A, B])
    load_files(spark, [path], f"{scratch}/raw", YELLOW)
    audit = load_audit(spark, {"yellow": [path]}, {"yellow": f"{scratch}/raw"})
    plan = audit._jdf.queryExecution().executedPlan().toString().splitlines()
    first = max(i for i, step in enumerate(plan) if "HashAggregate" in step and "__key" in step)
    assert "Exchange" in plan[first + 1]
    row = audit.first()
    assert (row.file_rows, row.stored_rows, row.duplicate_rows) == (3, 3, 1)
