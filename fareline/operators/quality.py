"""Declarative data tests. Each check returns its offending rows; the report counts them.

Checks never raise: a failing check is a warning for whoever reads the report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.joins import bounded_broadcast

log = logging.getLogger(__name__)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their row counts.

    Counted with a partial (map-side) aggregate, so a very frequent value does not gather
    its rows in one task.
    """
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL, with all their columns."""
    return df.where(F.col(column).isNull())


def check_relationships(df: DataFrame, columns: list[str], parent: DataFrame, parent_key: str,
                        row_id: str) -> DataFrame:
    """One row per (row, checked column) whose non-NULL value is missing from ``parent``.

    Output columns: ``column_name``, ``row_id``, ``location_id`` (the offending value). The
    parent's keys are deduplicated and broadcast once their size is checked.
    """
    keys = bounded_broadcast(parent.select(F.col(parent_key).alias("__key")).distinct())
    values = None
    for c in columns:
        part = df.select(F.lit(c).alias("column_name"), F.col(row_id),
                         F.col(c).cast("bigint").alias("location_id")) \
                 .where(F.col("location_id").isNotNull())
        values = part if values is None else values.unionByName(part)
    return values.join(keys, values["location_id"] == keys["__key"], "left_anti")


def check_accepted_values(df: DataFrame, column: str, accepted: list) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``accepted``, with their row counts."""
    return (df.where(~F.col(column).isin(accepted))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


@dataclass(frozen=True)
class Check:
    name: str
    column: str
    failures: DataFrame  # offending rows of the check


ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5]


def staging_checks(staged: DataFrame, zones: DataFrame) -> list[Check]:
    """The five tests declared on a staging model: unique and not-NULL trip key, both zone ids
    present in the raw zone lookup, payment type among the accepted codes.

    The staged rows are saved once to the shared checkpoint folder: each check reads
    different columns, so without it every check would rebuild the model from the raw
    table.
    """
    staged = staged.checkpoint()
    rel = check_relationships(staged, ["pickup_location_id", "dropoff_location_id"], zones,
                              "locationid", "trip_id")
    return [
        Check("unique", "trip_id", check_unique(staged, "trip_id")),
        Check("not_null", "trip_id", check_not_null(staged, "trip_id")),
        Check("relationships", "pickup_location_id",
              rel.where(F.col("column_name") == "pickup_location_id")),
        Check("relationships", "dropoff_location_id",
              rel.where(F.col("column_name") == "dropoff_location_id")),
        Check("accepted_values", "payment_type",
              check_accepted_values(staged, "payment_type", ACCEPTED_PAYMENT_TYPES)),
    ]


def check_report(checks: list[Check]) -> DataFrame:
    """One row per check: ``check_name``, ``column_name``, ``failures`` and ``status``
    ('warn' above zero failures, else 'pass').

    All checks run as one query over the checks' rows.
    """
    report = None
    for chk in checks:
        row = chk.failures.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(chk.name).alias("check_name"), F.lit(chk.column).alias("column_name"),
            F.col("failures"))
        report = row if report is None else report.unionByName(row)
    return report.withColumn(
        "status", F.when(F.col("failures") > 0, F.lit("warn")).otherwise(F.lit("pass")))


def warn_on_failures(report: DataFrame) -> list[tuple[str, str, int]]:
    """Log a warning for every failing check of a report; return the failures found.

    The report has one row per check, so bringing it to the driver is cheap.
    """
    failing = [(r["check_name"], r["column_name"], int(r["failures"]))
               for r in report.where(F.col("status") == "warn").collect()]
    for name, column, n in failing:
        log.warning("data test %s on %s failed for %d rows", name, column, n)
    return failing
