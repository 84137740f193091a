"""A Merkle tree over a data set: one digest vouches for all rows, and a short proof for each.

Every group of rows (such as a source) has a tree of its own over the digests of its rows, and a last
tree stands over the groups. While several nodes remain, each run of three becomes one: the digest of
its members' digests as text. The levels are stored as node rows linked to an ancestor a few levels up,
with the siblings on the way. A recursive query climbs these links from every row, gathers the siblings
and folds the digest of the row as it is found today; it ends at the root digest only if the row is
unchanged.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.operators.joins import bounded_broadcast
from fareline.storage import fresh_location

_ARITY = 3
_SPAN = 6                       # levels that one stored link climbs
_RUN = _ARITY ** _SPAN          # nodes under one stored ancestor
_LINK = ("parent bigint, parent_size bigint, parent_digest string, "
         "siblings array<struct<before: string, after: string>>")

# Each round joins the rows that still climb with the links of the upper levels, a small table.
_CLIMB = """
WITH RECURSIVE climb(row, tree, node, folded, siblings) AS (
  SELECT row, tree, parent, {fold_first}, {siblings_first} FROM {first}
  UNION ALL
  SELECT row, climb.tree, parent, {fold_next}, concat(climb.siblings, {siblings_next})
  FROM climb JOIN {links} AS up ON climb.node = up.node
)
SELECT row, tree, folded, siblings FROM climb WHERE node = {root}
"""


def _fold(digest: str, siblings: str) -> str:
    return (f"aggregate({siblings}, {digest}, "
            "(below, run) -> sha2(concat(run.before, below, run.after), 256))")


def _packed(siblings: str) -> str:
    return f"unhex(array_join(transform({siblings}, run -> concat(run.before, run.after)), ''))"


def row_digest(**columns: Column | str) -> Column:
    """SHA-256 of a row's values, in the given order, as lower-case hex text.

    A value enters as the length of its text in bytes, a colon and the text, a null as a dash, so
    different rows never give the same input.
    """
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string")
             for value in columns.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``number`` (from 0) in the given order, without a sort in one task.

    Rows are dealt to tasks by ranges and sorted there; the rows of earlier tasks count on top. Only
    the number of rows of each task reaches the driver.
    """
    rows = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    # The upper bits of ``at`` tell the task, the lower 33 the row in it.
    task, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    counts = dict(rows.groupBy(task).count().collect())
    offsets = [0, *accumulate(counts.get(i, 0) for i in range(max(counts, default=0)))]
    offset = F.element_at(F.array(*map(F.lit, offsets)), (task + 1).cast("int"))
    return rows.withColumn("number", offset.cast("bigint") + row).drop("at")


def _link_run(step: int):
    """Links all nodes of one run to their common ancestor."""
    def link(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        size, level = nodes["size"][0].as_py(), nodes["digest"].to_pylist()
        siblings = [[] for _ in level]
        for climbed in range(_SPAN):
            if size == 1:
                break
            runs = [level[i:i + _ARITY] for i in range(0, len(level), _ARITY)]
            for i, steps in enumerate(siblings):
                above, at = divmod(i // _ARITY ** climbed, _ARITY)
                steps.append({"before": "".join(runs[above][:at]),
                              "after": "".join(runs[above][at + 1:])})
            level = [sha256("".join(run).encode()).hexdigest() for run in runs]
            size = -(-size // _ARITY)
        ancestor = (nodes["number"][0].as_py() << 6) + step
        for name, value, kind in (("parent", ancestor, pa.int64()), ("parent_size", size, pa.int64()),
                                  ("parent_digest", level[0], pa.string())):
            nodes = nodes.append_column(name, pa.repeat(pa.scalar(value, kind), len(nodes)))
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return nodes.append_column("siblings", pa.array(siblings, kind))
    return link


def _build(nodes: DataFrame, folder: str, step: int) -> tuple[DataFrame, int]:
    """Store the links of all levels above ``nodes``; return the top of each tree.

    ``nodes`` has tree, size (nodes of the tree), place (from 0), number (of the first row below),
    node, digest and whatever else belongs to it. A link never spans more than ``_RUN`` nodes, so no
    task holds a whole tree. Also returns the next free step.
    """
    spark, tops = nodes.sparkSession, None
    while True:
        schema = StructType([*nodes.schema.fields, *StructType.fromDDL(_LINK).fields])
        nodes.groupBy("tree", F.floor(F.col("place") / _RUN)).applyInArrow(
            _link_run(step), schema).write.parquet(f"{folder}/step-{step}")
        parents = spark.read.schema(schema).parquet(f"{folder}/step-{step}").where(
            F.col("place") % _RUN == 0).select(
            "tree", F.col("parent_size").alias("size"),
            F.floor(F.col("place") / _RUN).alias("place"), "number",
            F.col("parent").alias("node"), F.col("parent_digest").alias("digest"))
        done = parents.where("size = 1")
        tops = done if tops is None else tops.union(done)
        nodes, step = parents.where("size > 1"), step + 1
        if nodes.isEmpty():
            return tops, step


def prove_rows(rows: DataFrame, group: str, order: str, digest: str, today: str) -> DataFrame:
    """Build the tree over ``rows`` and check each row's digest of ``today`` against it.

    The trees of the groups hold the column ``digest`` in the order of ``order``, nulls first; rows
    that tie follow their digests. Groups follow their names, nulls first. Returns the given columns
    with subroot, root, proof_sha256 (the digest of all siblings from the row to the root),
    folded_root and verified. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    # The query below stops at a million rows unless told otherwise.
    spark.conf.set("spark.sql.cteRecursionRowLimit", -1)
    columns = rows.columns
    rows = _numbered(rows.select(
        F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"),
        F.col(today).alias("today"), F.struct(*columns).alias("row")), "group", "order", "digest")
    groups = bounded_broadcast(rows.groupBy(F.col("group").alias("name")).agg(
        F.min("number").alias("tree"), F.count("*").alias("size")).checkpoint())
    leaves = rows.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", "size", (F.col("number") - F.col("tree")).alias("place"), "number",
        F.shiftleft("number", 6).alias("node"), "digest", "today", "row")
    folder = fresh_location(spark, "manifest")
    subroots, step = _build(leaves, folder, 1)
    if subroots.isEmpty():
        return _result(leaves.select("*", *(F.lit("").alias(name) for name in (
            "subroot", "root", "folded"))).withColumn("siblings", F.lit(b"")), columns)
    last = _numbered(subroots.drop("place", "number", "size"), "tree")
    count = last.count()
    last = last.select(F.lit(-1).cast("bigint").alias("tree"), F.lit(count).alias("size"),
                       F.col("number").alias("place"), F.col("tree").alias("number"), "node", "digest")
    root, end = _build(last, folder, step)
    root = root.first()

    paths = [f"{folder}/step-{i}" for i in range(2, end)]
    upper = spark.read.parquet(*paths).select("node", "parent", F.col("siblings").alias("runs"))
    query = _CLIMB.format(
        fold_first=_fold("today", "siblings"), siblings_first=_packed("siblings"),
        fold_next=_fold("folded", "runs"), siblings_next=_packed("runs"), root=root.node,
        first="{first}", links="{links}")
    climbed = spark.sql(query, first=spark.read.parquet(f"{folder}/step-1"), links=upper)
    tops = bounded_broadcast(subroots.select("tree", F.col("digest").alias("subroot")))
    return _result(climbed.join(tops, "tree").withColumn("root", F.lit(root.digest)), columns)


def _result(climbed: DataFrame, columns: list[str]) -> DataFrame:
    return climbed.select(
        *(F.col("row")[name].alias(name) for name in columns), "subroot", "root",
        F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
