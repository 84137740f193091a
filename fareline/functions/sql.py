"""SQL-callable functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fareline.functions.columns import PAYMENT_TYPE_FALLBACK, PAYMENT_TYPE_LABELS


def register_payment_type_function(spark: SparkSession,
                                   name: str = "payment_type_description") -> str:
    """Register ``name(code BIGINT) -> STRING`` for use from SQL.

    It is a SQL function, so Catalyst inlines it and no Python runs per row.
    """
    cases = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPE_LABELS.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(payment_type BIGINT) RETURNS STRING "
        f"RETURN CASE payment_type {cases} ELSE '{PAYMENT_TYPE_FALLBACK}' END"
    )
    return name
