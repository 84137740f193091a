"""Merging the small data files that repeated appends leave in a table's partitions.

Each monthly load adds a data file to every day it has trips of, late ones included. Scans then open
many tiny files. Compaction rewrites only the partitions in which files can be merged.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.sources.layouts import DAY_COLUMN, read_day_table
from fareline.storage import partition_files

MAX_FILE_BYTES = 128 * 1024 * 1024
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def merged_files(sizes: dict[str, int], max_bytes: int) -> list[list[str]]:
    """Group the files of one partition so that each group fits into one file of ``max_bytes``.

    Files go, largest first, into the first group with room; one above the limit stays alone.
    """
    groups: list[list[str]] = []
    room: list[int] = []
    for name, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        fit = next((i for i, left in enumerate(room) if size <= left), None)
        if fit is None:
            groups.append([name])
            room.append(max_bytes - size)
        else:
            groups[fit].append(name)
            room[fit] -= size
    return groups


def plan_compaction(files: list[tuple[str, str, int]], max_bytes: int = MAX_FILE_BYTES,
                    files_per_task: int = 32) -> list[tuple[str, str, int]]:
    """Which task rewrites which file: (partition folder, file name, task number).

    Partitions where nothing can be merged are left out. A task writes at most ``files_per_task``
    files and, as tasks write one file per partition, never two of the same partition.
    """
    merges = []
    for folder, held in groupby(files, key=lambda file: file[0]):
        sizes = {name: size for _, name, size in held}
        groups = merged_files(sizes, max_bytes)
        if len(groups) < len(sizes):
            merges += [(place, folder, group, sum(sizes[name] for name in group))
                       for place, group in enumerate(groups)]
    plan, task, total, folders = [], 0, 0, set()
    for _, folder, group, size in sorted(merges):
        if folders and (folder in folders or total + size > max_bytes or len(folders) == files_per_task):
            task, total, folders = task + 1, 0, set()
        total += size
        folders.add(folder)
        plan += [(folder, name, task) for name in group]
    return plan


def compact_partitions(spark: SparkSession, path: str, schema: StructType, day_col: str = DAY_COLUMN,
                       max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Merge the small files of a table stored by day; report rows and files of each day.

    ``files_before`` and ``files_after`` count a day's data files. Rows never change. Days where no two
    files fit into one of ``max_bytes`` keep their files untouched, so a second run rewrites nothing.
    The files are found by listing the table. Only days to be merged are read, and each merged file is
    written by one task. A day's old files go once all new ones are complete.
    """
    before = partition_files(spark, path)
    # Merged files can turn out smaller than their parts, so that two more of them fit together.
    while plan := plan_compaction(partition_files(spark, path), max_bytes):
        _rewrite(spark, path, schema, day_col, plan)
    counts: dict[str, list[int]] = {}
    for when, files in enumerate((before, partition_files(spark, path))):
        for folder, _, _ in files:
            counts.setdefault(folder, [0, 0])[when] += 1
    listed = spark.createDataFrame(
        [(_day_text(folder), *both) for folder, both in counts.items()],
        "day string, files_before bigint, files_after bigint")
    rows = read_day_table(spark, path, schema, day_col).groupBy(day_col).agg(
        F.count(F.lit(1)).alias("day_rows"))
    return rows.join(listed, F.col(day_col).eqNullSafe(F.col("day").cast("date"))).select(
        day_col, "day_rows", "files_before", "files_after")


def _day_text(folder: str) -> str | None:
    value = folder.split("=", 1)[1]
    return None if value == NO_VALUE else value


def _rewrite(spark: SparkSession, path: str, schema: StructType, day_col: str,
             plan: list[tuple[str, str, int]]) -> None:
    days = {_day_text(folder) for folder, _, _ in plan}
    chosen = F.col(day_col).isin([F.lit(day).cast("date") for day in sorted(days - {None})])
    if None in days:
        chosen = chosen | F.col(day_col).isNull()
    table = read_day_table(spark, path, schema, day_col)
    rows = table.where(chosen).select(*table.columns, F.col("_metadata.file_name").alias("__file"))
    tasks = spark.createDataFrame([(_day_text(folder), name, task) for folder, name, task in plan],
                                  "__day string, __name string, __task int")
    same_file = ((F.col("__file") == F.col("__name"))
                 & F.col(day_col).eqNullSafe(F.col("__day").cast("date")))
    (rows.join(tasks, same_file).repartitionById(plan[-1][2] + 1, F.col("__task"))
     .select(*table.columns).write.mode("overwrite").option("maxRecordsPerFile", 0)
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path))
