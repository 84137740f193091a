"""Running totals over a sorted table, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: str, order: str, columns: list[str]) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its total up to and including the row.

    Totals run within each ``group`` along ``order``, whose values must be distinct there. Rows are
    dealt to tasks by ranges of (group, order); each task adds up its own share, and the totals of
    earlier shares, one row per task and group, are added on top.
    """
    rows = (rows.repartitionByRange(group, order)
            .withColumn("__share", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(group).orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "__share").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = rows.groupBy(group, "__share").agg(*(F.sum(c).alias(f"__{c}") for c in columns)).select(
        group, "__share", *(F.coalesce(F.sum(f"__{c}").over(earlier), F.lit(0)).alias(f"__{c}")
                            for c in columns))
    return (rows.join(F.broadcast(before), [group, "__share"])
            .withColumns({c: F.col(f"__{c}") + F.sum(c).over(within) for c in columns})
            .drop("__share", *(f"__{c}" for c in columns)))
