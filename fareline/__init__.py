"""fareline: a PySpark library for loading, modelling, checking and analysing taxi trip records.

Every public function takes and returns Spark DataFrames (or writes Spark tables), so the
same code runs on a laptop in local mode and on a cluster over many terabytes.
"""

__all__ = ["functions", "sources", "operators", "plans", "ml", "streaming"]
