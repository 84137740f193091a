"""Reading input tables and publishing results as views or stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.storage import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables, e.g. ``yellow_tripdata``."""
    return spark.read.parquet(table_path(tables_dir, name))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view; it is recomputed wherever it is read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, path: str, name: str | None = None,
                  partition_by: list[str] | None = None,
                  columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Store ``df`` as a Parquet table at ``path``, replacing earlier content; read it back.

    With ``columns`` (name, type) pairs, the query's columns are renamed and cast by position
    first. With ``name``, the stored table is also registered as a temporary view of that name.
    """
    if columns:
        if len(columns) != len(df.columns):
            raise ValueError(f"{len(columns)} column definitions for {len(df.columns)} columns")
        df = df.toDF(*[c for c, _ in columns]).select(
            *[F.col(f"`{c}`").cast(t).alias(c) for c, t in columns])
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    if name:
        stored.createOrReplaceTempView(name)
    return stored


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Create an empty typed Parquet table at ``path`` unless one exists; return it.

    Existing content is never touched.
    """
    try:
        existing = spark.read.parquet(path)
        missing = [f.name for f in schema.fields if f.name not in existing.columns]
        if missing:
            raise ValueError(f"table at {path} lacks columns {missing}")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        empty = spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)
        writer = empty.write.mode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
    return spark.read.schema(schema).parquet(path)
