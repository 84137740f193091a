"""Is the tip model still fit for use? Drift of its requests, and its error on later months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.ml.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    labelled,
    tip_features,
)
from fareline.ml.tip_model import PREDICTION, fit_tip_model, predict
from fareline.operators.running import running_totals


def _value_counts(rows: DataFrame, name: str) -> DataFrame:
    """How often each value of each feature occurs: feature, number or text, and count ``name``."""
    values = [F.struct(F.lit(c).alias("feature"),
                       (F.col(c).cast("double") if c in NUMERIC_FEATURES
                        else F.lit(None).cast("double")).alias("number"),
                       (F.lit(None).cast("string") if c in NUMERIC_FEATURES
                        else F.col(c).cast("string")).alias("text")) for c in FEATURES]
    return rows.select(F.inline(F.array(*values))).groupBy("feature", "number", "text").agg(
        F.count(F.lit(1)).alias(name))


def feature_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """How far the features of ``requests`` have moved from those of ``training``, one row each.

    ``drift`` runs from 0 (same distribution) to 1 over the values that are not NULL. For numbers it is
    the largest gap between the two sets' shares of values up to any x, for categories half the sum of
    the differences between the shares. ``unseen_share`` is the share of request values that no
    training row has. Figures of an empty set are NULL.

    Rows are reduced to values with their counts before anything is sorted.
    """
    both = ["training", "requests"]
    counts = _value_counts(training, "training").withColumn("requests", F.lit(0).cast("bigint")) \
        .unionByName(_value_counts(requests, "requests").withColumn(
            "training", F.lit(0).cast("bigint"))) \
        .groupBy("feature", "number", "text").agg(*(F.sum(c).alias(c) for c in both)).checkpoint()
    given = F.col("number").isNotNull() | F.col("text").isNotNull()

    def share_of_nulls(c: str) -> Column:
        return F.try_divide(F.sum(F.when(~given, F.col(c)).otherwise(0)), F.sum(c))

    totals = counts.groupBy("feature").agg(
        *(share_of_nulls(c).alias(f"{c}_nulls") for c in both),
        *(F.sum(F.when(given, F.col(c))).alias(f"{c}_given") for c in both))
    totals = F.broadcast(totals)                                # one row per feature

    def share(c: str) -> Column:
        return F.try_divide(F.col(c), F.col(f"{c}_given"))

    gap = F.abs(share("training") - share("requests"))
    numbers = running_totals(counts.where("number is not null").drop("text"), "feature", "number",
                             both).join(totals, "feature").groupBy("feature").agg(
        F.max(gap).alias("drift"), F.lit(None).cast("double").alias("unseen_share"))
    unseen = F.when(F.col("training") == 0, share("requests")).otherwise(0.0)
    texts = counts.where("text is not null").join(totals, "feature").groupBy("feature").agg(
        (F.sum(gap) / 2).alias("drift"), F.sum(unseen).alias("unseen_share"))
    names = training.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(numbers.union(texts), "feature", "left").select(
        "feature", F.col("training_nulls").alias("training_null_share"),
        F.col("requests_nulls").alias("request_null_share"), "drift", "unseen_share")


def backtest(trips: DataFrame, cutoff: str, pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Error of a tip model trained only on trips before ``cutoff``, per later pickup month.

    ``baseline_error`` is the root mean squared error of always guessing the mean tip of the training
    rows. Rows with missing features or zones unknown to the model are scored too.
    """
    rows = labelled(tip_features(trips, keep=[pickup_col]))
    later = F.col(pickup_col) >= F.lit(cutoff).cast("timestamp_ntz")
    training = rows.where(~later).drop(pickup_col)
    mean_tip = training.agg(F.avg(LABEL)).first()[0]
    if mean_tip is None:
        raise ValueError(f"no labelled trips before {cutoff} to train on")
    scored = predict(fit_tip_model(training), rows.where(later))
    error, guess = F.col(LABEL) - F.col(PREDICTION), F.col(LABEL) - F.lit(mean_tip)
    return scored.groupBy(F.date_format(pickup_col, "yyyy-MM").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(LABEL).alias("mean_tip"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
        F.sqrt(F.avg(guess * guess)).alias("baseline_error"))
