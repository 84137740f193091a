"""Source rows traced into the trip fact."""

from fareline.plans.fact_trace import run_trace_trips_to_fact, trace_trips
from fareline.plans.staging import run_fact_trips
from fareline.schemas import YELLOW
from tests.oracle import assert_same_rows
from tests.rows import ts, yellow, zones
from tests.sql_files import reference_sql


def test_each_row_counts_once(spark):
    later = {"tpep_pickup_datetime": ts(2019, 2, 1)}
    trips = yellow(spark, {}, {"filename": "other.csv"}, {"tip_amount": None}, {"DOLocationID": 3},
                   {"VendorID": None}, later | {"PULocationID": 3}, later | {"VendorID": 2},
                   later | {"VendorID": 4, "DOLocationID": None})
    found = {tuple(row) for row in trace_trips(trips, zones(spark), YELLOW).collect()}
    assert found == {("yellow", "2019-01", 5, 1, 1, 2, 0, 1), ("yellow", "2019-02", 3, 0, 0, 0, 2, 1)}


def test_traced_rows_add_up_to_the_fact(spark, odd):
    traced = run_trace_trips_to_fact(spark, odd)
    assert_same_rows(traced, odd, reference_sql("plans", "trace_trips_to_fact"))
    assert sum(row.fact_rows for row in traced.collect()) == run_fact_trips(spark, odd).count()
