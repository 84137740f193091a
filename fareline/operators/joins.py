"""Joins against lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is broadcast to every executor. A zone lookup has a few hundred rows.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only after checking it has at most ``max_rows`` rows.

    Above the bound no hint is given and Spark picks a shuffle join (adaptive execution may
    still broadcast it at run time if it turns out small). The check scans ``small`` once.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def add_lookup_columns(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                       columns: dict[str, str], how: str = "left") -> DataFrame:
    """Join ``lookup`` on ``df[key] == lookup[lookup_key]`` and add ``columns``
    (lookup column -> new name). With ``how='left'`` unmatched rows stay with NULL names.
    """
    side = lookup.select(F.col(lookup_key).alias("__lookup_key"),
                         *[F.col(src).alias(dst) for src, dst in columns.items()])
    side = bounded_broadcast(side)
    joined = df.join(side, df[key] == side["__lookup_key"], how)
    return joined.drop("__lookup_key")
