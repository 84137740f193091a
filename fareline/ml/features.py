"""The tip model's feature table and its reproducible train/evaluation split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL_FEATURES = ["PULocationID", "DOLocationID", "payment_type"]
FEATURES = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
            "fare_amount", "tolls_amount"]
LABEL = "tip_amount"
EVAL_PERCENT = 20


def tip_features(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Seven features and the tip label for trips whose fare is not NULL and not 0.

    Zone ids and payment type become the decimal text of the integer so the model treats
    them as categories. No other filter applies. Columns named in ``keep`` stay as they are.
    """
    fare = F.col("fare_amount")
    kept = trips.where(fare.isNotNull() & (fare != 0))

    def as_text(c):
        return F.col(c).cast("decimal(38,0)").cast("string").alias(c)

    return kept.select(
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        as_text("PULocationID"), as_text("DOLocationID"), as_text("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"), *(keep or []))


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col(LABEL).isNotNull())


def eval_flag(columns: list[str], percent: int = EVAL_PERCENT):
    """True for about ``percent``% of rows, decided by an MD5 of the row's own values only,
    so identical rows fall on the same side and every rerun gives the same split."""
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("∅")) for c in columns])
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100
    return bucket < percent


def with_eval_flag(rows: DataFrame, percent: int = EVAL_PERCENT) -> DataFrame:
    """Rows plus ``is_eval``."""
    return rows.withColumn("is_eval", eval_flag(rows.columns, percent))
