"""Run a job by name from the command line.

    python -m fareline JOB TABLES_DIR [--output PATH] [--show N]

JOB is the name of any ``run_<name>`` job in the library (``python -m fareline --list``
prints them). TABLES_DIR is a folder holding the Parquet tables the job reads. With
``--output`` the result is written there as Parquet (replacing earlier content); otherwise
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = [
    "fareline.plans.analytics", "fareline.plans.staging", "fareline.plans.checks",
    "fareline.plans.loading", "fareline.plans.warehouse", "fareline.plans.reports",
    "fareline.plans.corrections", "fareline.plans.fact_trace",
    "fareline.ml.jobs",
]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` function of the job modules, by ``<name>``."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module_name:
                found[name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame | None:
    parser = argparse.ArgumentParser(prog="python -m fareline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return None
    if args.job not in available or not args.tables_dir:
        parser.error(f"give a known job and a tables folder; jobs: {', '.join(sorted(available))}")
    spark = spark or (SparkSession.builder.appName(f"fareline-{args.job}")
                      .config("spark.ui.enabled", "false").getOrCreate())
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return result
