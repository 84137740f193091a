"""Replacing a database table through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_database_table(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
                           properties: dict[str, str] | None = None) -> None:
    """Drop and recreate ``table`` from ``df``'s schema, then insert every row in batches of
    ``batch_size``. Each Spark task inserts its own partition over its own connection; no
    row-index column is written."""
    (df.write.mode("overwrite").option("truncate", False).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
