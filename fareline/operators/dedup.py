"""Keeping one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One whole row per distinct ``keys``: the smallest by ``order`` then by every other
    column, ascending with NULLs first. The choice is total, so reruns pick the same row.

    Written as an aggregate of ``min(struct(...))`` rather than a ranking window: Spark
    combines it partially on the map side, so a key holding a large share of the rows is
    reduced inside each task before the shuffle instead of landing whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order + rest]).alias("__row")
    picked = df.groupBy(*keys).agg(F.min(ranked).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)
