"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unsettled(stars: DataFrame) -> int:
    """Number of nodes that still have several labels, or are a label and have one."""
    seen = stars.select("node", F.lit(1).alias("has")).union(stars.select("label", F.lit(0)))
    return seen.groupBy("node").agg(F.sum("has").alias("labels"), F.min("has").alias("has")).where(
        "labels > 1 or (labels = 1 and has = 0)").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, label) for every node of ``edges`` (a, b); a label is the smallest node.

    Alternates two steps until all components are stars: every node links its larger neighbours, then
    its smaller ones, to the smallest node it knows. The number of edges never grows and the number of
    rounds is logarithmic in practice, also for long chains; edges that are stars already, such as an
    earlier result, take none. Each round is checkpointed, so lost executors cost at most one round.
    Self-links and nulls are ignored.
    """
    stars = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                          F.least("a", "b").alias("label"))
             .distinct().checkpoint())
    while _unsettled(stars):
        both = stars.union(stars.select(F.col("label"), F.col("node")))
        least = both.groupBy("node").agg(F.min("label").alias("least"))
        larger = (both.join(least, "node").where("label > node")
                  .select(F.col("label").alias("node"), F.least("node", "least").alias("label")))
        least = larger.groupBy("node").agg(F.min("label").alias("least"))
        stars = (larger.join(least, "node").where("label <> least").select("label", "least")
                 .union(least).toDF("node", "label").distinct().checkpoint())
    return stars.union(stars.select("label", "label").distinct())
