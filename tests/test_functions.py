import hashlib
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fareline.functions import (
    decode_payment_type,
    plain_number_text,
    row_fingerprint,
    strict_cast,
    surrogate_key,
)
from fareline.functions.sql import register_payment_type_function


def test_plain_number_text(spark):
    values = [12.0, 12.5, 100.0, 0.0, None, 1e-7, -3.25, 1e7, 158511.75, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_number_text("x")).collect()]
    assert got == ["12", "12.5", "100", "0", None, "0.0000001", "-3.25", "10000000",
                   "158511.75", "0.1"]


def test_fingerprint_has_no_separator_by_default(spark):
    df = spark.createDataFrame([(1, 23), (12, 3)], "a bigint, b bigint")
    plain = {r[0] for r in df.select(row_fingerprint(df, ["a", "b"])).collect()}
    assert plain == {hashlib.md5(b"123").hexdigest()}
    split = {r[0] for r in df.select(row_fingerprint(df, ["a", "b"], "|")).collect()}
    assert len(split) == 2


def test_fingerprint_prints_doubles_plainly_and_null_as_empty(spark):
    df = spark.createDataFrame([(12.0, None), (12.5, 100.0), (0.0, 1.0)], "f double, d double")
    got = [r[0] for r in df.select(row_fingerprint(df, ["f", "d"])).collect()]
    want = [hashlib.md5(s.encode()).hexdigest() for s in ("12", "12.5100", "01")]
    assert got == want


def test_decode_payment_type(spark):
    df = spark.createDataFrame([(None,), (1,), (6,), (9,), (0,)], "p bigint")
    got = [r[0] for r in df.select(decode_payment_type("p")).collect()]
    assert got == ["EMPTY", "Credit card", "Voided trip", "EMPTY", "EMPTY"]


def test_sql_function_matches_column_expression(spark):
    name = register_payment_type_function(spark)
    df = spark.createDataFrame([(c,) for c in [None, 1, 2, 3, 4, 5, 6, 7]], "p bigint")
    rows = df.select(decode_payment_type("p").alias("a"), F.expr(f"{name}(p)").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


def test_strict_cast_fails_on_bad_text(spark):
    df = spark.createDataFrame([("1",), (None,)], "v string")
    assert [r[0] for r in df.select(strict_cast("v", LongType())).collect()] == [1, None]
    bad = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception, match="cannot cast"):
        bad.select(strict_cast("v", LongType())).collect()


def test_surrogate_key_is_32_hex_and_distinct_per_pair(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "a")], "x bigint, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 4
    assert all(len(k) == 32 and all(ch in "0123456789abcdef" for ch in k) for k in keys)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, places=6,
                            allow_nan=False, allow_infinity=False), min_size=200, max_size=200))
def test_plain_number_text_is_the_shortest_plain_decimal(spark, values):
    floats = [float(v) for v in values] + [1e-7, 123456789.125, 0.001, 9999999.5, 1e7, 1e21,
                                         -1.23456789e-12, 1.5e-300, 1.7976931348623157e308]
    df = spark.createDataFrame([(x,) for x in floats], "x double")
    got = [r[0] for r in df.select(plain_number_text("x")).collect()]
    want = ["0" if x == 0 else format(Decimal(repr(x)).normalize(), "f") for x in floats]
    assert got == want
