"""Where jobs keep the tables they write when the caller names no location.

Output goes under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach, never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output, named after the job."""
    return f"{shared_root(spark)}/fareline/{name}-{uuid.uuid4().hex[:12]}"


def _files(spark: SparkSession, folder: str):
    """The folder as a Hadoop path, with its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def lasting_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder of a named result, the same in every session for one input folder."""
    return f"{shared_root(spark)}/fareline/{name}-{zlib.crc32(tables_dir.encode()):08x}"


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names inside a folder; none if it does not exist."""
    path, files = _files(spark, folder)
    return [x.getPath().getName() for x in files.listStatus(path)] if files.exists(path) else []


def latest_copy(spark: SparkSession, folder: str) -> str | None:
    """The last complete copy of a stored result, or None."""
    done = []
    for name in child_names(spark, folder):
        mark, files = _files(spark, f"{folder}/{name}/_SUCCESS")
        if files.exists(mark):
            done.append((files.getFileStatus(mark).getModificationTime(), name))
    return f"{folder}/{max(done)[1]}" if done else None


def next_copy(spark: SparkSession, folder: str) -> str:
    """Where to write the next copy of a result: over the older of two, so that readers of the
    latest are not disturbed and reruns never pile up."""
    latest = latest_copy(spark, folder)
    return f"{folder}/copy-{0 if latest is None or latest.endswith('1') else 1}"


def _statuses(spark: SparkSession, pattern: str) -> list:
    """The data files that a path names, matches or holds, as Hadoop file statuses."""
    path, files = _files(spark, pattern)
    found, todo = [], list(files.globStatus(path) or [])
    while todo:
        status = todo.pop()
        if status.isDirectory():
            todo += [x for x in files.listStatus(status.getPath())
                     if not x.getPath().getName().startswith(("_", "."))]
        else:
            found.append(status)
    return found


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the data files that a path names, matches or holds."""
    return sorted(status.getPath().toString() for status in _statuses(spark, pattern))


def input_version(spark: SparkSession, path: str) -> str:
    """A fingerprint of a table's files: it changes with their names, sizes or times.

    Lists the files and reads none of them.
    """
    files = sorted((status.getPath().toString(), status.getLen(), status.getModificationTime())
                   for status in _statuses(spark, path))
    return f"{len(files)}-{zlib.crc32(repr(files).encode()):08x}"


def partition_files(spark: SparkSession, path: str) -> list[tuple[str, str, int]]:
    """The data files of a table stored by one partition column: partition folder, name and bytes."""
    return sorted((status.getPath().getParent().getName(), status.getPath().getName(), status.getLen())
                  for status in _statuses(spark, path)
                  if "=" in status.getPath().getParent().getName())


def application_key(spark: SparkSession) -> str:
    """Identifies the running Spark application, for results reused within it."""
    return spark.conf.get("spark.app.id", None) or str(id(spark))


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet input table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
