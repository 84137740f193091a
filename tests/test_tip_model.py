"""The tip model on generated rows: exact least squares, laws between metrics, attributions,
unseen levels, versions and request parsing. All rows and request bodies are made up."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.ml.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, with_eval_flag
from fareline.ml.requests import instances, parse_requests, quarantined, score_requests
from fareline.ml.tip_model import (
    evaluate,
    explain_predictions,
    fit_tip_model,
    load_version,
    model_terms,
    predict,
    read_version_weights,
    save_version,
    trials_frame,
    tune,
)

SCHEMA = ("passenger_count bigint, trip_distance double, PULocationID string, "
          "DOLocationID string, payment_type string, fare_amount double, tolls_amount double, "
          "tip_amount double")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    out = []
    for _ in range(3000):
        pay = rng.choice(["1", "1", "1", "2", "3"])
        fare = round(rng.uniform(3, 60), 2)
        pu = rng.choice(["10", "20", "30", "40"])
        do = rng.choice(["10", "20", "30", None])
        pc = rng.choice([1, 1, 2, 3, None])
        dist = round(fare / 3 + rng.uniform(-1, 1), 2)
        tolls = rng.choice([0.0, 0.0, 6.55])
        tip = round((0.2 * fare if pay == "1" else 0.0) + 0.1 * tolls + rng.gauss(0, 0.3), 2)
        out.append((pc, dist, pu, do, pay, fare, tolls, tip))
    return spark.createDataFrame(out, SCHEMA)


@pytest.fixture(scope="module")
def model(rows):
    return fit_tip_model(rows)


def test_weights_equal_numpy_least_squares(rows, model):
    terms = model_terms(model)
    pdf = rows.toPandas()
    cols = []
    for c in NUMERIC_FEATURES:
        cols.append(pdf[c].astype(float).fillna(pdf[c].astype(float).mean()).to_numpy())
    for c in CATEGORICAL_FEATURES:
        levels = terms.labels[c]
        values = pdf[c].fillna("__NULL__")
        for lvl in levels[:-1]:
            cols.append((values == lvl).astype(float).to_numpy())
    x = np.column_stack([np.ones(len(pdf))] + cols)
    beta, *_ = np.linalg.lstsq(x, pdf["tip_amount"].to_numpy(), rcond=None)
    ours = [terms.intercept] + [terms.numeric[c] for c in NUMERIC_FEATURES]
    for c in CATEGORICAL_FEATURES:
        ours += [terms.categorical[c][lvl] for lvl in terms.labels[c][:-1]]
    assert np.allclose(beta, ours, atol=1e-6)


def test_metric_laws(rows, model):
    m = evaluate(model, rows).collect()[0]
    assert m["rows"] == 3000
    assert math.isclose(m["root_mean_squared_error"] ** 2, m["mean_squared_error"], rel_tol=1e-9)
    assert m["explained_variance"] >= m["r2_score"] - 1e-12
    assert m["r2_score"] > 0.5


def test_attributions_add_up_to_the_prediction(rows, model):
    out = explain_predictions(model, rows, rows)
    assert out.agg(F.max("approximation_error")).collect()[0][0] < 1e-6
    baseline = out.select("baseline_prediction_value").distinct().collect()
    assert len(baseline) == 1
    mean_pred = predict(model, rows).agg(F.avg("predicted_tip_amount")).collect()[0][0]
    assert math.isclose(baseline[0][0], mean_pred, rel_tol=1e-9, abs_tol=1e-9)
    top = out.first()["top_feature_attributions"]
    assert len(top) == 3 and abs(top[0]["attribution"]) >= abs(top[2]["attribution"])


def test_unseen_levels_and_nulls_score_finitely(spark, model):
    odd = spark.createDataFrame(
        [(None, None, "999", "", None, 10.0, None, None), (1, 2.0, "0", "10", "7", None, 0.0, None)],
        SCHEMA)
    preds = [r["predicted_tip_amount"] for r in predict(model, odd).collect()]
    assert all(p is not None and math.isfinite(p) and -5 < p < 20 for p in preds)


def test_split_is_content_based(spark, rows):
    a = with_eval_flag(rows).collect()
    b = with_eval_flag(rows.repartition(5)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    share = sum(r["is_eval"] for r in a) / len(a)
    assert 0.15 < share < 0.25


def test_versions_are_numbered_and_reload_identically(spark, rows, model, scratch):
    assert save_version(model, scratch, "tip") == 1
    assert save_version(model, scratch, "tip") == 2
    again = load_version(scratch, "tip", 1)
    a = predict(model, rows).select("predicted_tip_amount").collect()
    b = predict(again, rows).select("predicted_tip_amount").collect()
    assert all(math.isclose(x[0], y[0], rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b))
    assert read_version_weights(spark, scratch, "tip", 2).select("version").distinct().collect()[0][0] == 2


def test_tuning_runs_five_trials_and_marks_one(spark, rows):
    flagged = with_eval_flag(rows)
    results = tune(flagged.where(~F.col("is_eval")).drop("is_eval"),
                   flagged.where(F.col("is_eval")).drop("is_eval"))
    frame = trials_frame(spark, results).collect()
    assert [r["trial_id"] for r in frame] == [1, 2, 3, 4, 5]
    assert sum(r["is_optimal"] for r in frame) == 1
    assert all(0 <= r["l1_reg"] <= 20 and r["l2_reg"] in (0, 0.1, 1, 10) for r in frame)


def test_request_parsing_and_quarantine(spark, model):
    inst = {"passenger_count": "2", "trip_distance": 1.5, "PULocationID": "10",
            "DOLocationID": 20, "payment_type": "1", "fare_amount": "9.5", "tolls_amount": 0,
            "unexpected": "ignored"}
    bodies = [
        (1, json.dumps({"instances": [inst, {"fare_amount": 4.0}]})),
        (2, '{"instances": [ {"fare_amount": 3'),
        (3, json.dumps({"inputs": [inst]})),
        (4, json.dumps({"instances": []})),
        (5, "null"),
        (6, json.dumps([inst])),
    ]
    req = spark.createDataFrame([(i, b) for i, b in bodies], "request_id bigint, body string") \
        .withColumn("received_at", F.current_timestamp().cast("timestamp_ntz"))
    reasons = {r["request_id"]: r["reason"] for r in quarantined(parse_requests(req)).collect()}
    assert reasons == {2: "invalid_json", 3: "no_instances", 4: "empty_instances",
                       5: "no_instances", 6: "no_instances"}
    scored = score_requests(model, req).orderBy("instance_index").collect()
    assert [r["instance_index"] for r in scored] == [0, 1]
    first = scored[0]
    assert (first["passenger_count"], first["fare_amount"], first["DOLocationID"]) == (2, 9.5, "20")
    assert scored[1]["PULocationID"] is None
    assert all(math.isfinite(r["predicted_tip_amount"]) for r in scored)
    assert scored[0].asDict().keys() >= set(FEATURES)


def test_request_ids_keep_their_exact_text(spark):
    body = ('{"instances": [{"PULocationID": 132.50, "DOLocationID": 1e2, "payment_type": "a: 1.0, 2",'
            ' "fare_amount": -1.50e1, "tolls_amount": 3}, 1.50, [2.0]]}')
    requests = spark.createDataFrame([(1, body), (2, body.replace("3}", "3} " * 2))],
                                     "request_id bigint, body string").withColumn(
        "received_at", F.current_timestamp().cast("timestamp_ntz"))
    parsed = parse_requests(requests)
    rows = instances(parsed).orderBy("instance_index").collect()
    assert [row["PULocationID"] for row in rows] == ["132.50", None, None]
    assert (rows[0]["DOLocationID"], rows[0]["payment_type"]) == ("1e2", "a: 1.0, 2")
    assert (rows[0]["fare_amount"], rows[0]["tolls_amount"]) == (-15.0, 3.0)
    assert quarantined(parsed).first()["reason"] == "invalid_json"


def test_long_request_bodies_are_read(spark):
    body = json.dumps({"instances": [{"PULocationID": "x" * 5000, "fare_amount": 1.5}] * 300})
    parsed = parse_requests(spark.createDataFrame([(1, body)], "request_id bigint, body string"))
    assert instances(parsed).where("fare_amount = 1.5").count() == 300
