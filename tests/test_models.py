"""Staging, dimension, fact and data tests on hand-made rows."""


from fareline.operators.quality import check_report, staging_checks
from fareline.plans.staging import (
    FACT_COLUMNS,
    STAGING_COLUMNS,
    build_trip_models,
    stage_green_trips,
    stage_yellow_trips,
    trip_fact,
    zone_dimension,
)
from tests.rows import green, ts, yellow, zones


def test_one_row_per_vendor_and_pickup_same_on_every_run(spark):
    raw = yellow(spark, {"fare_amount": 30.0}, {"fare_amount": 10.0}, {"fare_amount": 20.0},
                 {"VendorID": None})
    first = stage_yellow_trips(raw).collect()
    again = stage_yellow_trips(raw.repartition(3)).collect()
    assert len(first) == 1 and first == again
    assert float(first[0]["fare_amount"]) == 10.0


def test_staging_columns_types_and_payment_codes(spark):
    raw = yellow(spark, {"payment_type": None, "tpep_pickup_datetime": ts(2019, 1, 1, 1)},
                 {"payment_type": 6, "tpep_pickup_datetime": ts(2019, 1, 1, 2)},
                 {"payment_type": 9, "tpep_pickup_datetime": ts(2019, 1, 1, 3)})
    staged = stage_yellow_trips(raw)
    assert staged.columns == STAGING_COLUMNS
    types = dict(staged.dtypes)
    assert types["trip_distance"] == "decimal(38,9)" and types["vendor_id"] == "bigint"
    assert types["trip_type"] == "bigint" and types["ehail_fee"] == "decimal(38,9)"
    got = sorted((r["payment_type"], r["payment_type_description"]) for r in staged.collect())
    assert got == [(0, "EMPTY"), (6, "Voided trip"), (9, "EMPTY")]
    assert all(r["trip_type"] is None and r["ehail_fee"] is None for r in staged.collect())
    report = {(r["check_name"], r["column_name"]): r["failures"]
              for r in check_report(staging_checks(staged, zones(spark))).collect()}
    assert report[("accepted_values", "payment_type")] == 3


def test_same_trip_in_both_services_gives_two_fact_rows_with_one_key(spark):
    y = stage_yellow_trips(yellow(spark, {"VendorID": 2}))
    g = stage_green_trips(green(spark, {}))
    fact = trip_fact(g, y, zone_dimension(zones(spark)))
    rows = fact.collect()
    assert fact.columns == FACT_COLUMNS
    assert len(rows) == 2 and rows[0]["trip_id"] == rows[1]["trip_id"]


def test_unknown_null_and_missing_zones_leave_the_fact(spark):
    raw = green(spark, {"DOLocationID": 3, "lpep_pickup_datetime": ts(2019, 1, 1, 1)},
                {"DOLocationID": 4, "lpep_pickup_datetime": ts(2019, 1, 1, 2)},
                {"DOLocationID": 99, "lpep_pickup_datetime": ts(2019, 1, 1, 3)},
                {"DOLocationID": 2, "lpep_pickup_datetime": ts(2019, 1, 1, 4)})
    staged = stage_green_trips(raw)
    fact = trip_fact(staged, stage_yellow_trips(yellow(spark, {"VendorID": None})),
                     zone_dimension(zones(spark)))
    assert [r["dropoff_location_id"] for r in fact.collect()] == [2]
    assert [r["dropoff_zone"] for r in fact.collect()] == ["Beta"]
    report = {(r["check_name"], r["column_name"]): r["failures"]
              for r in check_report(staging_checks(staged, zones(spark))).collect()}
    assert report[("relationships", "dropoff_location_id")] == 1
    assert report[("relationships", "pickup_location_id")] == 0


def test_zone_dimension_relabels_boro_and_keeps_unknown(spark):
    dim = {r["locationid"]: r for r in zone_dimension(zones(spark)).collect()}
    assert dim[2]["service_zone"] == "Green Zone" and dim[1]["service_zone"] == "Yellow Zone"
    assert dim[3]["borough"] == "Unknown" and dim[4]["service_zone"] is None


def test_test_run_cap_applies_after_dedup(spark):
    raw = yellow(spark, *[{"tpep_pickup_datetime": ts(2019, 1, 1, 0, m), "fare_amount": float(k)}
                          for m in range(50) for k in range(3)])
    sample = stage_yellow_trips(raw, limit=20).collect()
    full = {r["trip_id"]: r for r in stage_yellow_trips(raw).collect()}
    assert len(sample) == 20 and len({r["trip_id"] for r in sample}) == 20
    assert all(full[r["trip_id"]] == r for r in sample)


def test_build_is_repeatable_and_reports_warnings(spark, scratch, caplog):
    y = yellow(spark, {"DOLocationID": 99})
    g = green(spark, {"payment_type": None})
    first = build_trip_models(y, g, zones(spark), scratch).collect()
    second = build_trip_models(y, g, zones(spark), scratch).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert spark.table("stg_green_tripdata").count() == 1
    assert spark.table("dim_zones").count() == 4
    assert any("accepted_values" in rec.getMessage() for rec in caplog.records)
