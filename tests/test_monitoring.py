"""Drift and backtests of the tip model. All features and trips are made up."""

import math
import random

import pytest

from fareline.ml.features import CATEGORICAL_FEATURES, FEATURES
from fareline.ml.monitoring import backtest, feature_drift
from fareline.operators.running import running_totals
from fareline.schemas import TIP_FEATURE_SCHEMA
from tests.rows import ts, yellow


def plain_drift(training, requests, at, category):
    a, b = ([row[at] for row in rows if row[at] is not None] for rows in (training, requests))
    if category:
        gaps = [abs(a.count(x) / len(a) - b.count(x) / len(b)) for x in {*a, *b}]
        return sum(gaps) / 2, sum(x not in a for x in b) / len(b)
    return max(abs(sum(x <= y for x in a) / len(a) - sum(x <= y for x in b) / len(b))
               for y in [*a, *b]), None


def test_drift_equals_a_plain_version(spark):
    rng = random.Random(7)

    def rows(n, shift):
        return [(rng.choice([None, 1, 2, 3]), rng.gauss(shift, 1), rng.choice(["1", "", "01", None]),
                 rng.choice(["1", "2"]), str(rng.randrange(1 + 3 * shift)),
                 float(rng.randrange(5) - shift), 0.0) for _ in range(n)]

    training, requests = rows(300, 0), rows(170, 1)
    found = {row.feature: row for row in feature_drift(
        spark.createDataFrame(training, TIP_FEATURE_SCHEMA),
        spark.createDataFrame(requests, TIP_FEATURE_SCHEMA)).collect()}
    assert sorted(found) == sorted(FEATURES)
    for at, name in enumerate(FEATURES):
        drift, unseen = plain_drift(training, requests, at, name in CATEGORICAL_FEATURES)
        row = found[name]
        assert row.drift == pytest.approx(drift)
        assert row.unseen_share == (unseen if unseen is None else pytest.approx(unseen))
        assert row.training_null_share == pytest.approx(sum(r[at] is None for r in training) / 300)
        assert row.request_null_share == pytest.approx(sum(r[at] is None for r in requests) / 170)


def test_drift_of_an_empty_set_is_unknown(spark):
    some = spark.createDataFrame([(1, 1.0, "1", "1", "1", 1.0, 1.0)], TIP_FEATURE_SCHEMA)
    rows = feature_drift(some, some.limit(0)).collect()
    assert len(rows) == len(FEATURES) and all(row.drift is None for row in rows)


def test_running_totals_over_many_tasks(spark):
    rows = spark.range(1000).selectExpr("id % 2 as kind", "id as at", "id * 3 as n")
    found = {row["at"]: row.n for row in running_totals(
        rows.repartition(7), "kind", "at", ["n"]).collect()}
    assert found == {i: sum(range(i % 2, i + 1, 2)) * 3 for i in range(1000)}


def test_backtest_scores_only_later_trips(spark):
    rng = random.Random(8)
    trips = []
    for i in range(240):
        fare = rng.choice([5.0, 10.0, 20.0, 40.0])
        trips.append({"tpep_pickup_datetime": ts(2020, 7 + i % 6, 3), "fare_amount": fare,
                      "tip_amount": fare / 5, "PULocationID": 1 + i % 3, "DOLocationID": 2 + i % 2,
                      "payment_type": 1 + i // 7 % 2})
    odd = [{"tpep_pickup_datetime": ts(2088, 1, 1), "passenger_count": None, "PULocationID": 99},
           {"tpep_pickup_datetime": ts(2020, 12, 1), "tip_amount": None}]
    table = yellow(spark, *trips, *odd)
    found = {row.pickup_month: row for row in backtest(table, "2020-11-01 00:00:00").collect()}
    assert {name: row.trips for name, row in found.items()} == {
        "2020-11": 40, "2020-12": 40, "2088-01": 1}
    known = [t["tip_amount"] for t in trips if t["tpep_pickup_datetime"] < ts(2020, 11, 1)]
    later = [t["tip_amount"] for t in trips if t["tpep_pickup_datetime"] == ts(2020, 11, 3)]
    mean = sum(known) / len(known)
    row = found["2020-11"]
    assert row.mean_tip == pytest.approx(sum(later) / 40)
    assert row.baseline_error == pytest.approx(math.sqrt(sum((x - mean) ** 2 for x in later) / 40))
    assert row.root_mean_squared_error < 0.01 < row.baseline_error
    with pytest.raises(ValueError, match="no labelled trips"):
        backtest(table, "2000-01-01 00:00:00")
