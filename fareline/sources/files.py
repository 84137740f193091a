"""CSV and Parquet file sources: typed and positional CSV scans, seed lookups, CSV to
Parquet conversion, multi-file Parquet reads and external tables over path patterns."""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fareline.functions.columns import strict_cast
from fareline.schemas import BY_NAME_TYPES
from fareline.storage import matching_files


def source_file_name(strip_gz: bool = True) -> Column:
    """Base name of the file each row came from (``.gz`` removed by default)."""
    name = F.col("_metadata.file_name")
    return F.regexp_replace(name, r"\.gz$", "") if strip_gz else name


def _typed(name: str, to: DataType, strict: bool = True) -> Column:
    c = F.col(f"`{name}`")
    if not strict:
        if isinstance(to, IntegralType):
            return c.try_cast(DecimalType(38, 9)).try_cast(to)
        return c.try_cast(to)
    if isinstance(to, IntegralType):
        # Whole numbers written with a fraction ('1.0') are accepted; '1.5' or 'abc' fail.
        dec = strict_cast(c, DecimalType(38, 9), name)
        return F.when(dec.isNotNull() & (dec != F.floor(dec)),
                      F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "),
                                             c.cast("string"))).cast(to)) \
            .otherwise(dec.cast(to))
    if isinstance(to, TimestampNTZType):
        return strict_cast(c, to, name)
    return strict_cast(c, to, name)


def header_lines(spark: SparkSession, paths: list[str], parallel: int = 32) -> dict[str, str]:
    """The first line of each file that ``paths`` name, match or hold; empty files are left out.

    Only the start of each file is read, through the session's file systems and without a Spark job,
    ``parallel`` files at a time. Compressed files are told by their suffix.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(path: str) -> str | None:
        where = jvm.org.apache.hadoop.fs.Path(path)
        stream, codec = where.getFileSystem(conf).open(where), codecs.getCodec(where)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    files = [path for pattern in paths for path in matching_files(spark, pattern)]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return {path: line for path, line in zip(files, pool.map(first_line, files)) if line}


def read_csv_by_name(spark: SparkSession, paths: list[str] | str,
                     types: dict[str, DataType] = BY_NAME_TYPES,
                     strict: bool = True, file_name_col: str | None = None) -> DataFrame:
    """Read CSV files with a header, binding columns by exact header name in every file.

    Declared columns are typed: a value that does not parse is an error (with
    ``strict=False`` it becomes NULL instead) and an empty field is NULL. A declared name
    absent from a file is ignored (NULL in that file's rows); undeclared columns stay text.
    Spark binds the files of one scan to the first file's header, so files are grouped by
    their header and each group is scanned on its own; the groups are stacked by name.
    With ``file_name_col``, each row also carries the base name of its file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    groups: dict[str, list[str]] = defaultdict(list)
    for path, header in header_lines(spark, paths).items():
        groups[header].append(path)
    if len(groups) <= 1:
        groups = {"": paths}
    parts = []
    for group_paths in groups.values():
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("mode", "FAILFAST").csv(group_paths))
        cols = [_typed(c, types[c], strict).alias(c) if c in types else F.col(f"`{c}`")
                for c in raw.columns]
        if file_name_col:
            cols.append(F.col("_metadata.file_name").alias(file_name_col))
        parts.append(raw.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_csv_positional(spark: SparkSession, paths: list[str] | str, schema: StructType,
                        validate_all_columns: bool = True) -> DataFrame:
    """Read CSV files into ``schema`` by column position, skipping each file's header.

    A field that does not parse as its position's type fails the read. Spark parses only
    the columns a query uses, so with ``validate_all_columns`` a predicate that references
    every column (and is always true) makes each field be parsed even when the caller
    selects a few.
    """
    df = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
          .option("mode", "FAILFAST").csv(paths))
    if validate_all_columns:
        every = F.concat_ws("\u0001", *[F.col(f.name).cast("string") for f in schema.fields])
        df = df.where(F.length(every) >= 0)
    return df


def load_seed_csv(spark: SparkSession, path: str, key: str = "locationid") -> DataFrame:
    """A small lookup CSV with a header, types inferred; the key becomes a bigint and text
    is kept exactly as written (blanks and case unchanged, empty fields NULL)."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return df.withColumn(key, F.col(key).cast("bigint"))


def convert_csv_to_parquet(spark: SparkSession, csv_paths: list[str], out_dir: str,
                           types: dict[str, DataType] = BY_NAME_TYPES) -> DataFrame:
    """Convert each CSV file to Parquet under the declared types, one output per input.

    The output of ``name.csv.gz`` (or ``name.csv``) is the folder
    ``out_dir/parquet_file=name.parquet``. Gzip files cannot be split, so each input is read
    by one task and written by that same task: the conversion needs no shuffle. An input
    with a header but no data rows gets no output, and the job then raises naming it.
    Returns the written rows read back, with ``parquet_file``.
    """
    df = read_csv_by_name(spark, csv_paths, types, file_name_col="__source")
    out_name = F.regexp_replace(F.col("__source"), r"\.csv(\.gz)?$", ".parquet")
    seen = Observation()
    df.withColumn("parquet_file", out_name).drop("__source").observe(
        seen, F.collect_set("parquet_file").alias("files")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy("parquet_file").parquet(out_dir)
    produced = set(seen.get["files"])
    expected = {posixpath.basename(p).removesuffix(".gz").removesuffix(".csv") + ".parquet"
                for p in csv_paths}
    empty = sorted(expected - produced)
    if empty:
        raise ValueError(f"CSV files without data rows were not converted: {empty}")
    return spark.read.parquet(out_dir).where(F.col("parquet_file").isin(sorted(produced)))


def read_parquet_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several Parquet files (for example monthly trip files) read as one DataFrame."""
    return spark.read.parquet(*paths)


def parquet_schemas(spark: SparkSession, paths: list[str], parallel: int = 32) -> dict[str, str]:
    """The schema, as text, of each Parquet file that ``paths`` name, match or hold.

    Only the files' footers are read, ``parallel`` at a time and without a Spark job.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet.hadoop

    def schema(path: str) -> str:
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    files = sorted({path for pattern in paths for path in matching_files(spark, pattern)})
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return dict(zip(files, pool.map(schema, files)))


def _conformed(held: StructField | None, want: StructField) -> Column:
    if held is None:
        return F.lit(None).cast(want.dataType)
    if held.dataType == want.dataType:
        return F.col(f"`{held.name}`")          # left bare, so that filters reach the file
    if isinstance(held.dataType, IntegralType) and isinstance(want.dataType, LongType):
        return F.col(f"`{held.name}`").cast(want.dataType)
    return _typed(held.name, want.dataType)


def read_parquet_by_name(spark: SparkSession, paths: list[str], schema: StructType,
                         file_name_col: str | None = None) -> DataFrame:
    """Read Parquet files whose columns differ in type, spelling, order or number as one table.

    Columns are matched by name in any case and converted to the types of ``schema``. A value that
    its type cannot hold, such as 1.5 in a whole-number column, is an error rather than a NULL. A
    column that a file lacks is NULL in its rows, and columns that ``schema`` does not name are left
    out. Files of one form are scanned together, so the plan grows with the forms, not the files.
    With ``file_name_col``, each row also carries the base name of its file.
    """
    forms: dict[str, list[str]] = defaultdict(list)
    for path, form in parquet_schemas(spark, paths).items():
        forms[form].append(path)
    if not forms:
        raise FileNotFoundError(f"no Parquet files at {paths}")
    parts = []
    for files in forms.values():
        part = spark.read.parquet(*files)
        held = {field.name.lower(): field for field in part.schema.fields}
        columns = [_conformed(held.get(want.name.lower()), want).alias(want.name)
                   for want in schema.fields]
        if file_name_col:
            columns.append(F.col("_metadata.file_name").alias(file_name_col))
        parts.append(part.select(*columns))
    return reduce(DataFrame.unionAll, parts)


def _path_pattern(glob: str) -> str:
    """A regular expression for the file paths that a glob of *, ?, [a-c] and {a,b} matches, or the
    files of a folder it matches."""
    marks = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")", ",": "|"}
    # Sets such as [1-3] and [^a] mean the same in both.
    parts = re.findall(r"\[[^]]+\]|.", glob.removeprefix("file:"), re.DOTALL)
    path = "".join(marks.get(c, c if len(c) > 1 or c.isalnum() or c in "/_-=" else f"[{c}]")
                   for c in parts)
    return f"(?:^|:|//){path}(?:/[^/]*)?$"


def register_external_table(spark: SparkSession, name: str, patterns: list[str],
                            file_format: str = "parquet") -> DataFrame:
    """Name the files matched by path ``patterns`` as one queryable view, copying no data.

    The view is defined by SQL text, so every read lists the files again and sees files
    added since. Patterns in the same folder are combined into one brace glob, and each further
    folder leaves out what earlier ones match, so a file matched by two patterns is read once.
    """
    by_dir: dict[str, list[str]] = defaultdict(list)
    for p in patterns:
        folder, leaf = posixpath.split(p)
        by_dir[folder].append(leaf)
    parts, earlier = [], []
    for folder, leaves in by_dir.items():
        glob = leaves[0] if len(leaves) == 1 else "{" + ",".join(leaves) + "}"
        rest = "".join(f" AND NOT _metadata.file_path RLIKE '{x}'" for x in earlier)
        parts.append(f"SELECT * FROM {file_format}.`{folder}/{glob}` WHERE true{rest}")
        earlier += [_path_pattern(f"{folder}/{leaf}") for leaf in leaves]
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS " + " UNION ALL ".join(parts))
    return spark.table(name)
