"""Incremental loads of monthly trip files into raw tables.

A raw table holds every loaded row with two extra columns: ``unique_row_id``, an MD5
fingerprint of vendor, pickup and dropoff times, pickup and dropoff zones, fare and distance,
and ``filename``, the source file's base name. A load inserts only rows whose fingerprint the
table lacks and never updates or deletes, so loading a file twice adds nothing; copies inside
one file are all kept because the merge compares with the table only.

The raw table is stored partitioned by pickup month. A fingerprint contains the pickup time,
so a row can only collide with rows of its own pickup month: the merge reads the keys of the
months present in the batch, not the whole table.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from fareline.functions.columns import FINGERPRINT_FIELDS, file_month, row_fingerprint
from fareline.operators.joins import DEFAULT_BROADCAST_ROWS
from fareline.schemas import SERVICES, TripService
from fareline.sources.files import read_csv_positional, source_file_name
from fareline.sources.tables import ensure_table, read_table

MONTH_PARTITION = "pickup_month"
LOAD_LOG = "_loaded_files"
ROWS_PER_SHARE = 1_000_000      # rows of a pickup month that one task sorts and writes
MONTHS_AT_ONCE = 64             # pickup months that a task writes side by side


def fingerprint_columns(svc: TripService) -> list[str]:
    return [c.format(pickup=svc.pickup_col, dropoff=svc.dropoff_col) for c in FINGERPRINT_FIELDS]


def fingerprint(df: DataFrame, svc: TripService, separator: str = "") -> Column:
    """The loader's merge key for rows of ``svc``; see ``row_fingerprint``."""
    return row_fingerprint(df, fingerprint_columns(svc), separator)


def with_row_fingerprint(trips: DataFrame, svc: TripService) -> DataFrame:
    """All columns of ``trips`` plus ``unique_row_id``."""
    return trips.withColumn("unique_row_id", fingerprint(trips, svc))


def content_digest(df: DataFrame, columns: list[str]) -> Column:
    """MD5 of a row's values in ``columns``, equal exactly when the values are equal as
    grouping sees them: NULLs equal, negative zero equal to zero, timestamps to the
    microsecond."""
    types = {f.name: f.dataType for f in df.schema.fields}
    values = []
    for c in columns:
        col = F.col(c)
        if isinstance(types[c], (DoubleType, FloatType)):
            col = F.when(col == 0, F.lit(0.0).cast(types[c])).otherwise(col)
        values.append(col.alias(c))
    text = F.to_json(F.struct(*values), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                                          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.md5(text)


def fingerprint_conflicts(trips: DataFrame, svc: TripService) -> DataFrame:
    """Fingerprints shared by rows whose contents (all columns but ``filename``) differ.

    ``rows`` counts the rows with the fingerprint, ``variants`` their distinct contents
    (NULLs equal). Contents are compared through a 128-bit digest, so the shuffles carry a
    fingerprint, a digest and a count rather than whole rows; both grouped passes combine on
    the map side, so one very common fingerprint never gathers its rows in one task.
    """
    keyed = with_row_fingerprint(trips, svc)
    content = [c for c in trips.columns if c != "filename"]
    per_variant = keyed.groupBy("unique_row_id", content_digest(keyed, content).alias("__content")) \
        .agg(F.count(F.lit(1)).alias("n"))
    per_key = per_variant.groupBy("unique_row_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
    return per_key.where(F.col("variants") > 1)


def raw_table_schema(svc: TripService) -> StructType:
    return StructType(list(svc.raw_schema.fields)
                      + [StructField(MONTH_PARTITION, StringType(), True)])


def ensure_raw_table(spark: SparkSession, path: str, svc: TripService) -> DataFrame:
    """Create the typed, month-partitioned raw table at ``path`` unless it exists."""
    return ensure_table(spark, path, raw_table_schema(svc), [MONTH_PARTITION])


def read_raw_table(spark: SparkSession, path: str, svc: TripService) -> DataFrame:
    """The raw table's rows, with exactly the raw columns."""
    table = spark.read.schema(raw_table_schema(svc)).parquet(path)
    return table.select(*svc.raw_schema.names)


def keyed_batch(files: DataFrame, svc: TripService, file_col: str | None = None) -> DataFrame:
    """Rows of monthly files, stamped with file name, file month, fingerprint and pickup month.

    The file name comes from the scan's file metadata, or from ``file_col`` when the rows
    already carry it (as micro-batches of a stream do).
    """
    name = (F.regexp_replace(F.col(file_col), r"\.gz$", "") if file_col
            else source_file_name())
    stamped = files.withColumn("filename", name)
    if file_col:
        stamped = stamped.drop(file_col)
    stamped = stamped.withColumn(
        "__file_month", F.regexp_replace(file_month("filename"), "-", "").cast("int"))
    keyed = with_row_fingerprint(stamped, svc)
    return keyed.withColumn(MONTH_PARTITION, F.date_format(svc.pickup_col, "yyyy-MM"))


def month_sizes(rows: DataFrame) -> Counter:
    """Number of keyed rows per pickup month; one entry per calendar month, so the list is short."""
    return Counter({r[0]: r[1] for r in rows.groupBy(MONTH_PARTITION).count().collect()})


def deal_by_month(rows: DataFrame, sizes: Mapping[str | None, int], *key: str) -> DataFrame:
    """Deal rows to tasks, each with one pickup month or a share of it; rows of equal ``key`` meet.

    ``sizes`` holds the rows of each month. The new column ``__share`` numbers the tasks. Windows and
    groups by month, share and key need no further shuffle, and neither does a write by month.
    """
    plan, total = [], 0
    for month, size in sizes.items():
        shares = 1 + size // ROWS_PER_SHARE
        plan.append((month, total, shares))
        total += shares
    shares = rows.sparkSession.createDataFrame(plan, "__month string, __first int, __shares int")
    return (rows.join(F.broadcast(shares), F.col(MONTH_PARTITION).eqNullSafe(F.col("__month")))
            .withColumn("__share", (F.col("__first") + F.pmod(F.xxhash64(*key), "__shares")).cast("int"))
            .drop("__month", "__first", "__shares").repartitionById(max(total, 1), "__share"))


def first_file_rows(batch: DataFrame, sizes: Mapping[str | None, int] | None = None) -> DataFrame:
    """Rows of a multi-file batch whose fingerprint occurs in no earlier file (by file month);
    every copy in that earliest file stays.

    Equal fingerprints share their pickup month, so the rows are shuffled once, by month, and can be
    written by month as they come. Fingerprints travel as 16 bytes instead of 32 digits.
    """
    short = batch.withColumn("unique_row_id", F.unhex("unique_row_id"))
    files = Window.partitionBy(MONTH_PARTITION, "__share", "unique_row_id").orderBy("__file_month")
    return (deal_by_month(short, sizes or month_sizes(batch), "unique_row_id")
            .withColumn("__file", F.rank().over(files)).where("__file = 1").drop("__file", "__share")
            .withColumn("unique_row_id", F.lower(F.hex("unique_row_id"))))


def pickup_months(rows: DataFrame) -> list[str | None]:
    """Distinct pickup months ('yyyy-MM', NULL for rows without a pickup time) of keyed rows;
    one entry per calendar month, so the list is short."""
    return [r[0] for r in rows.select(MONTH_PARTITION).distinct().collect()]


def in_pickup_months(months: list[str | None]) -> Column:
    """Rows of the given pickup months, as a static filter on the raw table's partitions."""
    dated = [m for m in months if m is not None]
    chosen = F.col(MONTH_PARTITION).isin(dated) if dated else F.lit(False)
    return chosen | F.col(MONTH_PARTITION).isNull() if len(dated) < len(months) else chosen


@contextmanager
def months_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within this context, a task that writes by month keeps a file open for each of its months
    instead of sorting its rows by month first. Only the rows of further months are sorted."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, MONTHS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def unseen_rows(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose fingerprint neither ``known`` nor an earlier file of the batch holds.

    Only fingerprints are shuffled, to find those that occur in several files. These are usually few
    and are sent to where the rows are read. Where they are many, the rows are shuffled by month.
    """
    keys = batch.select("unique_row_id", "__file_month").union(known.select("unique_row_id", "__file_month"))
    repeated = (keys.select(F.unhex("unique_row_id").alias("__key"), "__file_month")
                .repartition("__key").groupBy("__key")
                .agg(F.min("__file_month").alias("__first"), F.max("__file_month").alias("__last"))
                .where("__first < __last").select("__key", "__first").checkpoint())
    if repeated.count() > DEFAULT_BROADCAST_ROWS:
        rows = first_file_rows(batch.unionByName(known, allowMissingColumns=True),
                               month_sizes(batch) + month_sizes(known))
    else:
        rows = (batch.join(F.broadcast(repeated), F.unhex("unique_row_id") == F.col("__key"), "left")
                .where("__first IS NULL OR __first = __file_month").drop("__key", "__first"))
    return rows.where("__file_month > 0")


def merge_insert_only(spark: SparkSession, batch: DataFrame, raw_path: str,
                      svc: TripService, unfinished: list[str] | None = None) -> None:
    """Append the rows of ``batch`` whose fingerprint neither the raw table nor an earlier file of
    the batch holds.

    Rows already stored from the files named in ``unfinished`` are what an interrupted load
    left behind: they do not count as known fingerprints, and each takes the place of one equal
    row of the batch, so a rerun ends with the same table as a load that never stopped.

    Only the target's key column is read, and only in the pickup months of the batch: a fingerprint
    contains the pickup time, so no other month can hold a match. The months become a static partition
    filter on the target scan. Known fingerprints count as those of a file before all others.
    """
    months = pickup_months(batch)
    if not months:
        return
    target = spark.read.schema(raw_table_schema(svc)).parquet(raw_path).where(in_pickup_months(months))
    left_behind = target.where(F.col("filename").isin(unfinished or []))
    if unfinished and not left_behind.isEmpty():
        left_behind = left_behind.select(*svc.raw_schema.names, MONTH_PARTITION).checkpoint()
        target = target.where(~F.col("filename").isin(unfinished))
    else:
        left_behind = None
    known = target.select("unique_row_id", MONTH_PARTITION, F.lit(0).alias("__file_month"))
    out = unseen_rows(batch, known).select(*svc.raw_schema.names, MONTH_PARTITION)
    if left_behind is not None:
        out = out.exceptAll(left_behind).hint("rebalance", MONTH_PARTITION)
    with months_side_by_side(batch.sparkSession):
        # Fingerprints shrink by half under this compression, and not at all under the default one.
        out.write.mode("append").option("compression", "zstd").partitionBy(MONTH_PARTITION).parquet(raw_path)


def merge_files(spark: SparkSession, files: DataFrame, raw_path: str, svc: TripService,
                names: list[str], file_col: str | None = None) -> None:
    """Merge rows read from one or more monthly files into the raw table: keep each row only
    from the earliest file holding its fingerprint, then insert the unseen fingerprints.

    ``names`` are the files' names; those not recorded as loaded may have been loaded in part.
    """
    done = loaded_files(spark, raw_path)
    merge_insert_only(spark, keyed_batch(files, svc, file_col), raw_path, svc,
                      [name for name in names if name not in done])


def _log_path(raw_path: str) -> str:
    # Spark ignores folders starting with '_' when it lists a table's files.
    return f"{raw_path.rstrip('/')}/{LOAD_LOG}"


def loaded_files(spark: SparkSession, raw_path: str) -> set[str]:
    """Names of the files already loaded into the raw table."""
    try:
        log = spark.read.schema("filename string").parquet(_log_path(raw_path))
        return {r[0] for r in log.distinct().collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return set()
        raise


def record_loaded(spark: SparkSession, raw_path: str, names: list[str]) -> None:
    rows = [(n,) for n in names]
    spark.createDataFrame(rows, "filename string").coalesce(1) \
        .write.mode("append").parquet(_log_path(raw_path))


def load_files(spark: SparkSession, csv_paths: list[str], raw_path: str, svc: TripService,
               skip_loaded: bool = True) -> DataFrame:
    """Load monthly CSV files into the raw table with the same result as loading them one
    by one in month order; return the raw table.

    All files are read by position under the service's load schema, failing on an unparsable
    field, first for their pickup months alone and then as a whole, and appended in one go. With ``skip_loaded``, files recorded as loaded are not read again.
    """
    ensure_raw_table(spark, raw_path, svc)
    done = loaded_files(spark, raw_path) if skip_loaded else set()
    todo = [p for p in csv_paths if posixpath.basename(p).removesuffix(".gz") not in done]
    if todo:
        files = read_csv_positional(spark, todo, svc.load_schema, validate_all_columns=False)
        names = [posixpath.basename(p).removesuffix(".gz") for p in todo]
        merge_files(spark, files, raw_path, svc, names)
        record_loaded(spark, raw_path, names)
    return read_raw_table(spark, raw_path, svc)


def month_file_paths(folder: str, svc: TripService, first: str, last: str,
                     suffix: str = ".csv") -> list[str]:
    """Paths of the service's monthly files from month ``first`` to ``last`` (yyyy-MM)."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{folder.rstrip('/')}/{svc.name}_tripdata_{y:04d}-{m:02d}{suffix}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def load_available_months(spark: SparkSession, folder: str, raw_paths: dict[str, str],
                          first: str = "2018-07", last: str = "2022-06") -> DataFrame:
    """Load the monthly files that ``folder`` holds for months ``first`` to ``last``, and report
    each month of each service: its status and the rows its raw table now stores from the file.

    The status is 'skipped' for files loaded earlier, 'loaded' for those loaded now and 'absent'
    where there is no file. ``raw_paths`` maps a service name to its raw table.
    """
    report = None
    for name, raw_path in raw_paths.items():
        svc = SERVICES[name]
        names = [posixpath.basename(path) for path in month_file_paths(folder, svc, first, last)]
        listed = (spark.read.format("binaryFile").option("pathGlobFilter", f"{name}_tripdata_*")
                  .load(folder).select("path").collect())
        present = {posixpath.basename(row.path).removesuffix(".gz"): row.path for row in listed}
        done = loaded_files(spark, raw_path)
        stored = load_files(spark, [present[n] for n in names if n in present], raw_path, svc)
        months = spark.createDataFrame(
            [(name, n, "skipped" if n in done else "loaded" if n in present else "absent")
             for n in names], "service string, filename string, status string")
        counts = stored.groupBy("filename").agg(F.count(F.lit(1)).alias("stored_rows"))
        part = months.join(counts, "filename", "left").select(
            "service", file_month("filename").alias("month"), "status",
            F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"))
        report = part if report is None else report.union(part)
    return report


def pending_months(spark: SparkSession, loaded: dict[str, DataFrame], first: str = "2018-07",
                   last: str = "2022-06") -> DataFrame:
    """Service-months in [first, last] whose monthly file has no row in its table yet.

    ``loaded`` maps a service name to its table (with a ``filename`` column). The calendar
    has one row per service and month; table file names are reduced to distinct values with
    a partial aggregate before the anti join.
    """
    schema = "service string, month string, file_name string"
    if first > last or not loaded:
        return spark.createDataFrame([], schema)
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(f"{first}-01")), F.to_date(F.lit(f"{last}-01")),
        F.expr("INTERVAL 1 MONTH"))).alias("m"))
    wanted = None
    names = None
    for svc_name, table in loaded.items():
        svc = svc_name.lower()
        part = calendar.select(F.lit(svc).alias("service"),
                               F.date_format("m", "yyyy-MM").alias("month"))
        wanted = part if wanted is None else wanted.unionByName(part)
        files = table.select(F.lit(svc).alias("__service"), F.col("filename").alias("__loaded"))
        names = files if names is None else names.unionByName(files)
    wanted = wanted.withColumn(
        "file_name", F.concat(F.col("service"), F.lit("_tripdata_"), F.col("month"), F.lit(".csv")))
    return wanted.join(names.distinct(), (F.col("service") == F.col("__service")) & (
        F.col("file_name") == F.col("__loaded")), "left_anti")


def load_audit(spark: SparkSession, csv_paths: dict[str, list[str]],
               raw_paths: dict[str, str]) -> DataFrame:
    """Per source file: rows in the file, rows stored under its name, repeated fingerprints
    within the file, whether anything landed, and the file's size in bytes."""
    out = None
    for svc_name, paths in csv_paths.items():
        svc = SERVICES[svc_name]
        files = read_csv_positional(spark, paths, svc.load_schema, validate_all_columns=False)
        keyed = with_row_fingerprint(
            files.withColumn("file_name", source_file_name()), svc)
        # Nearly all fingerprints differ, so they are dealt out before they are counted: a task that
        # reads a large file would otherwise have to remember all of its own.
        per_file = (keyed.select("file_name", F.unhex("unique_row_id").alias("__key")).repartition("__key")
                    .groupBy("file_name", "__key").agg(F.count(F.lit(1)).alias("n"))
                    .groupBy("file_name").agg(F.sum("n").alias("file_rows"),
                                              F.count(F.lit(1)).alias("__keys")))
        # The list of files, without their content: one with only a header has a row as well.
        listed = spark.read.format("binaryFile").load(paths).select(
            F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.gz$", "").alias("file_name"),
            F.col("length").alias("file_bytes"))
        per_file = listed.join(per_file, "file_name", "left").na.fill(0, ["file_rows", "__keys"])
        stored = read_raw_table(spark, raw_paths[svc_name], svc) \
            .groupBy(F.col("filename").alias("file_name")) \
            .agg(F.count(F.lit(1)).alias("stored_rows"))
        part = per_file.join(stored, "file_name", "left").select(
            "file_name", F.col("file_rows").cast("bigint"),
            F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
            (F.col("file_rows") - F.col("__keys")).cast("bigint").alias("duplicate_rows"),
            (F.coalesce("stored_rows", F.lit(0)) > 0).alias("landed"),
            F.col("file_bytes").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


# Jobs over a folder of input tables -------------------------------------------------------

def run_row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow trip with its merge fingerprint."""
    return with_row_fingerprint(read_table(spark, tables_dir, "yellow_tripdata"), SERVICES["yellow"])


def run_fingerprint_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow fingerprints shared by differing rows."""
    return fingerprint_conflicts(read_table(spark, tables_dir, "yellow_tripdata"),
                                 SERVICES["yellow"])


def run_pending_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months from 2018-07 to 2022-06 not yet loaded into the yellow or green tables."""
    return pending_months(spark, {"yellow": read_table(spark, tables_dir, "yellow_tripdata"),
                                  "green": read_table(spark, tables_dir, "green_tripdata")})
