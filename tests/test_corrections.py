"""Trips that later files correct. All trips are made up."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from fareline.plans.corrections import apply_trip_files, current_versions
from fareline.plans.loading import fingerprint_columns
from fareline.schemas import YELLOW
from tests.rows import ts, yellow


def month(number):
    return f"yellow_tripdata_2019-{number:02d}.csv"


def expected(rows):
    """Of each trip the distinct rows of its latest file, with its history."""
    trips = defaultdict(lambda: defaultdict(set))
    for row in rows:
        key = tuple(row[c] for c in fingerprint_columns(YELLOW))
        values = row.asDict()
        name = values.pop("filename")
        trips[key][name].add(tuple(values.items()))
    for files in trips.values():
        first, last = min(files), max(files)
        revised = any(found != files[last] for found in files.values())
        yield from (str((values, last, first, revised)) for values in files[last])


def stored(rows):
    for row in rows.collect():
        values = row.asDict()
        name, first, revised = (values.pop(c) for c in ("filename", "first_filename", "revised"))
        yield str((tuple(values.items()), name, first, revised))


def test_file_by_file_equals_all_at_once_and_reruns_change_nothing(spark, scratch):
    rng = random.Random(3)
    trips = yellow(spark, *(
        {"VendorID": rng.choice([1, None]), "tip_amount": rng.choice([2.0, 3.0, None]),
         "passenger_count": rng.choice([1, None]), "payment_type": rng.choice([1, 2]),
         "tpep_pickup_datetime": ts(2019, rng.randrange(1, 3), 5), "fare_amount": rng.choice([1.0, 2.0]),
         "DOLocationID": rng.choice([None, 2]), "filename": month(rng.randrange(1, 5))}
        for _ in range(60)))
    want = sorted(expected(trips.collect()))
    assert sorted(stored(apply_trip_files(trips, f"{scratch}/once"))) == want
    for number in (1, 2, 3, 4, 4):
        part = trips.where(F.col("filename") == month(number))
        found = apply_trip_files(part, f"{scratch}/steps")
    assert sorted(stored(found)) == want
    assert sorted(stored(apply_trip_files(trips.limit(0), f"{scratch}/steps"))) == want


def test_a_value_that_moves_between_columns_is_a_revision(spark, scratch):
    trips = yellow(spark, {"extra": None, "mta_tax": 0.5, "filename": month(1)},
                   {"extra": 0.5, "mta_tax": None, "filename": month(2)})
    row = apply_trip_files(trips, f"{scratch}/trips").first()
    assert (row.extra, row.revised, row.first_filename) == (0.5, True, month(1))


def test_versions_of_a_trip_meet_in_one_shuffle(spark):
    rows = yellow(spark, {}, {"filename": "yellow_tripdata_2019-02.csv", "tip_amount": 3.0}).selectExpr(
        "*", "filename AS first_filename", "false AS revised", "'2019-01' AS pickup_month")
    current = current_versions(rows, YELLOW)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange\b", plan)) == 1
    assert [(r.tip_amount, r.revised) for r in current.collect()] == [(3.0, True)]
