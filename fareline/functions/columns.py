"""Reusable column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Payment type codes and their labels; any other code, NULL included, reads as 'EMPTY'.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_TYPE_FALLBACK = "EMPTY"

MONEY_TYPE = DecimalType(38, 9)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payment_type(c: str | Column) -> Column:
    """Label of a payment type code."""
    c = col_of(c)
    expr = None
    for code, label in PAYMENT_TYPE_LABELS.items():
        expr = (F.when(c == code, label) if expr is None else expr.when(c == code, label))
    return expr.otherwise(PAYMENT_TYPE_FALLBACK)


def money(c: str | Column) -> Column:
    """Double dollars as ``decimal(38,9)``, rounded to nine places (bare NUMERIC would be (10,0))."""
    return col_of(c).cast(MONEY_TYPE)


def strict_cast(c: str | Column, to: DataType, name: str | None = None) -> Column:
    """Cast that fails the job on a value that does not parse, whatever the session's ANSI mode.

    A NULL input stays NULL; a non-NULL input that cannot become ``to`` raises an error naming
    the column and the value.
    """
    src = col_of(c)
    label = name or str(src)
    converted = src.try_cast(to)
    return F.when(src.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast {label} value '"),
                                         src.cast("string"), F.lit(f"' to {to.simpleString()}")))
                  .cast(to)).otherwise(converted)


def plain_number_text(c: str | Column) -> Column:
    """Text of a double in plain decimal: no exponent, no trailing zeros, no trailing point.

    12.0 gives '12', 12.5 gives '12.5', 0.0 and -0.0 give '0', 1e-7 gives '0.0000001'.
    Spark prints a double as its shortest round-trip decimal, with an exponent only outside
    [0.001, 10^7); for those few values the point is moved within the same digits.
    """
    x = col_of(c)
    text = x.cast("string")
    digits = F.rtrim(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), F.lit("0"))
    whole = F.substring_index(text, "E", -1).try_cast("int") + 1        # digits before the point
    moved = (F.when(whole <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits))
             .when(F.length(digits) <= whole, F.rpad(digits, whole, F.lit("0")))
             .otherwise(F.concat(F.substring(digits, F.lit(1), whole), F.lit("."),
                                 F.substring(digits, whole + 1, F.length(digits)))))
    moved = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), moved)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x == 0, F.lit("0"))
            .when(text.contains("E"), moved)
            .when(text.endswith(".0"), text.substr(F.lit(1), F.length(text) - 2))
            .otherwise(text))


def value_text(c: str | Column, dtype: DataType) -> Column:
    """Canonical text of a value for hashing: integers as digits, doubles plain, times
    'YYYY-MM-DD HH:MM:SS[.ffffff]' with trailing fraction zeros removed."""
    c = col_of(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return plain_number_text(c)
    if isinstance(dtype, DecimalType):
        return plain_number_text(c.cast("double"))
    if isinstance(dtype, (IntegralType, TimestampNTZType, TimestampType, StringType)):
        return c.cast("string")
    return c.cast("string")


# Fingerprint inputs, in hashing order, with the pickup/dropoff names filled per service.
FINGERPRINT_FIELDS = ("VendorID", "{pickup}", "{dropoff}", "PULocationID", "DOLocationID",
                      "fare_amount", "trip_distance")


def row_fingerprint(df: DataFrame, columns: list[str], separator: str = "") -> Column:
    """Lower-case hex MD5 of the texts of ``columns`` joined by ``separator`` (none by default).

    NULL contributes the empty string. With no separator, values can run together (zones 1 and
    23 hash like 12 and 3); pass a separator to avoid that.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(value_text(F.col(c), types[c]), F.lit("")) for c in columns]
    return F.md5(F.concat_ws(separator, *parts))


def surrogate_key(*cols: str | Column) -> Column:
    """32-hex-digit key of several columns: MD5 of their texts joined by '-', NULL as a marker."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("␀")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def file_month(filename: str | Column) -> Column:
    """The 'yyyy-MM' a monthly file is named for, e.g. 'yellow_tripdata_2019-01.csv' -> '2019-01'."""
    return F.regexp_extract(col_of(filename), r"(\d{4}-\d{2})", 1)


def month_start(month_text: str | Column) -> Column:
    """First instant of a 'yyyy-MM' month as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(F.concat(col_of(month_text), F.lit("-01 00:00:00")))


def day_range(ts: str | Column, first: str, last: str) -> Column:
    """Calendar day of ``ts`` in [first, last], both whole days included.

    Written as a half-open timestamp range so the Parquet reader can skip row groups.
    """
    ts = col_of(ts)
    lo = F.lit(first).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)
