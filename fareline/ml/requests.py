"""Batched JSON prediction requests: parsing, quarantine of unreadable ones, and scoring.

A request body is ``{"instances": [{feature: value, ...}, ...]}``. Every feature is parsed as
text first, so numbers sent as strings still read as numbers and ids keep their exact text. A list
element that is not an object is an instance whose features are all NULL.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareline.ml.features import FEATURES
from fareline.ml.tip_model import PREDICTION, predict

# Everything up to the next number that is not inside a string, and that number.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

INSTANCE_SCHEMA = StructType([StructField(c, StringType(), True) for c in FEATURES])


def parse_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Requests plus ``instances`` (the parsed list) and ``reason`` (NULL when scorable;
    'invalid_json', 'no_instances' or 'empty_instances' otherwise)."""
    body = F.col(body_col)
    # Inside brackets the strict parser also rejects text after the value; the list must then
    # hold exactly that one value.
    listed = F.concat(F.lit("["), body, F.lit("]"))
    valid = F.try_parse_json(listed).isNotNull() & (
        F.size(F.from_json(listed, "array<string>")) == 1)
    # Numbers become strings first, because the parser would write them anew (132.50 as 132.5).
    exact = F.regexp_replace(body, _NUMBER, '$1"$2"')
    elements = F.from_json(exact, "instances array<string>")["instances"]
    out = requests.withColumn("instances", F.transform(
        elements, lambda element: F.from_json(element, INSTANCE_SCHEMA)))
    reason = (F.when(~valid, "invalid_json")
              .when(F.col("instances").isNull(), "no_instances")
              .when(F.size("instances") == 0, "empty_instances"))
    return out.withColumn("reason", reason)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Requests that yield no instance, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def _number(c: str, to: str):
    text = F.col(c)
    if to == "bigint":
        return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
    return text.try_cast(to)


def instances(parsed: DataFrame) -> DataFrame:
    """One row per instance of each scorable request, in list order (``instance_index``)."""
    rows = parsed.where(F.col("reason").isNull()).select(
        "request_id", F.posexplode("instances").alias("instance_index", "__i"))
    return rows.select(
        "request_id", F.col("instance_index").cast("int"),
        _number("__i.passenger_count", "bigint").alias("passenger_count"),
        _number("__i.trip_distance", "double").alias("trip_distance"),
        F.col("__i.PULocationID").alias("PULocationID"),
        F.col("__i.DOLocationID").alias("DOLocationID"),
        F.col("__i.payment_type").alias("payment_type"),
        _number("__i.fare_amount", "double").alias("fare_amount"),
        _number("__i.tolls_amount", "double").alias("tolls_amount"))


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """One scored row per instance of every readable request; works on batches and streams."""
    return predict(model, instances(parse_requests(requests))).select(
        "request_id", "instance_index", *FEATURES, PREDICTION)
