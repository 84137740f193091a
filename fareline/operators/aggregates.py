"""Aggregates: column profiles, numeric summaries, daily resampling and quantiles.

Every aggregate here combines partially on the map side, so no single key or column
gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

QUARTILES = (0.25, 0.5, 0.75)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``data_type`` (short lower-case form),
    ``non_null`` values and total ``rows``. One pass over the data."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"__nn{i}").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*entries)), F.col("__rows").alias("rows"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs of the given columns as doubles, NULLs dropped."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return (wide.unpivot([], columns, "column_name", "value")
            .where(F.col("value").isNotNull()))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """How often each value occurs: (column_name, value, freq), saved so that ``df`` is read once."""
    return (_long_values(df, columns).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("freq")).checkpoint())


def exact_quantiles(freq: DataFrame, probabilities: tuple[float, ...] = QUARTILES,
                    values_per_bucket: int = 1_000_000) -> DataFrame:
    """Exact quantiles by linear interpolation between the sorted values at position
    ``p * (count - 1)``, one row per column of ``value_counts`` with ``q<100p>`` columns.

    No task ever sorts a whole column. The distinct values of each column are cut into ranges at
    approximate quantiles (a bounded-memory sketch), more of them the more values there are; exact
    running counts come from the totals per range plus a sort inside each range only.
    """
    buckets = 2 + freq.count() // values_per_bucket
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = freq.groupBy("column_name").agg(
        F.percentile_approx("value", cuts, 10 * buckets).alias("__bounds"))
    bucketed = freq.join(F.broadcast(bounds), "column_name").withColumn(
        "__bucket", F.size(F.filter("__bounds", lambda b: b < F.col("value")))).drop("__bounds")
    totals = bucketed.groupBy("column_name", "__bucket").agg(F.sum("freq").alias("__total"))
    by_bucket = Window.partitionBy("column_name").orderBy("__bucket")
    offsets = totals.select(
        "column_name", "__bucket",
        F.coalesce(F.sum("__total").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"),
        F.sum("__total").over(Window.partitionBy("column_name")).alias("n"))
    within = Window.partitionBy("column_name", "__bucket").orderBy("value")
    cum = (bucketed.join(F.broadcast(offsets), ["column_name", "__bucket"])
           .withColumn("upto", F.col("__offset")
                       + F.sum("freq").over(within.rowsBetween(Window.unboundedPreceding, 0))))
    cum = cum.withColumn("before", F.col("upto") - F.col("freq"))
    picks = []
    for i, p in enumerate(probabilities):
        pos = F.lit(p) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("before") <= rank) & (rank < F.col("upto"))
            picks.append(F.max(F.when(hit, F.col("value"))).alias(f"__{side}{i}"))
    agg = cum.groupBy("column_name").agg(F.max("n").alias("__n"), *picks)
    out = [F.col("column_name")]
    for i, p in enumerate(probabilities):
        pos = F.lit(p) * (F.col("__n") - 1)
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(f"q{round(p * 100)}"))
    return agg.select(*out)


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample standard deviation, min, quartiles and max of numeric columns,
    one row per column; NULLs ignored, repeated rows each counted."""
    columns = columns or numeric_columns(df)
    freq = value_counts(df, columns)
    means = freq.groupBy("column_name").agg(
        F.sum("freq").alias("count"), F.min("value").alias("min"), F.max("value").alias("max"),
        (F.sum(F.col("value") * F.col("freq")) / F.sum("freq")).alias("mean"))
    squares = F.sum(F.col("freq") * (F.col("value") - F.col("mean")) ** 2)
    stats = freq.join(means, "column_name").groupBy(
        "column_name", "count", "min", "max", "mean").agg(
        F.when(F.col("count") > 1, F.sqrt(squares / (F.col("count") - 1))).alias("stddev"))
    quant = exact_quantiles(freq)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    joined = names.join(stats, "column_name", "left").join(quant, "column_name", "left")
    return joined.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "stddev", "min", F.col("q25"), F.col("q50"), F.col("q75"), "max")


def approx_quantiles(df: DataFrame, columns: list[str],
                     probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99),
                     sketch_size: int = 1000, groups: int = 64) -> DataFrame:
    """Approximate quantiles (values present in the data) and the exact non-NULL count, one row
    per column; a column without values has count 0 and NULL quantiles.

    Each task keeps a sketch of ``sketch_size`` that bounds its memory; the default errs by about 0.3
    percent of the count in rank. The tasks' sketches are merged in two steps, ``groups`` at a time
    first, so that no task merges all sketches of a column.
    """
    parts = (_long_values(df, columns)
             .groupBy("column_name", F.pmod(F.spark_partition_id(), F.lit(groups)).alias("__group"))
             .agg(F.count(F.lit(1)).alias("count"),
                  F.kll_sketch_agg_double("value", sketch_size).alias("__sketch")))
    merged = parts.groupBy("column_name").agg(
        F.sum("count").alias("count"), F.kll_merge_agg_double("__sketch", sketch_size).alias("__sketch"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(merged, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        *[F.kll_sketch_get_quantile_double("__sketch", F.lit(p)).alias(f"p{round(p * 100)}")
          for p in probabilities])


def daily_max(df: DataFrame, ts_col: str, columns: list[str], day_col: str = "pickup_day",
              fill_days: bool = True) -> DataFrame:
    """Each column's maximum per calendar day of ``ts_col``, taken independently.

    With ``fill_days``, every day between the first and last day appears, empty days with
    NULLs. The calendar holds one row per day of the span, never per trip.
    """
    daily = (df.withColumn(day_col, F.to_date(ts_col))
             .groupBy(day_col).agg(*[F.max(c).alias(f"max_{c}") for c in columns]))
    if not fill_days:
        return daily
    calendar = daily.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(day_col))
    return calendar.join(daily, day_col, "left")
