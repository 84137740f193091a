"""Search of a set of query vectors against all vectors of a table, block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def comparable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Columns (id, vector of doubles), one row per id.

    Leaves out null ids, and vectors that are null or empty or hold a null, NaN or infinity. Of
    rows that share an id the smallest vector counts, in the order of its components.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & usable)
            .groupBy("id").agg(F.min("vector").alias("vector")))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


#: (queries, query ids, vectors, ids) to (query row, vector row, score) of the best in a block
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
                       tuple[np.ndarray, np.ndarray, np.ndarray]]


def search_blocks(rows: DataFrame, is_query: Column, search: BlockSearch, k: int,
                  score_type: str, block_rows: int) -> DataFrame:
    """Run ``search`` on every pair of a query block and a candidate block; keep the k best.

    ``rows`` has (id, vector). Queries and candidates are dealt by a hash into blocks of about
    ``block_rows``, so no task ever holds more than two blocks, whatever the size of the table.
    Only vectors of equal length meet. Returns query_id, rank, vec_id and score, largest first,
    ties going to the smaller id.
    """
    rows = rows.withColumn("length", F.size("vector")).checkpoint()
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    down, across = (max(1, math.ceil(n / block_rows)) for n in (asked, total))

    def dealt(blocks: int) -> Column:      # cogroup needs keys of one type on both sides
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    queries = (rows.where(is_query).withColumn("down", dealt(down))
               .withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
    candidates = (rows.withColumn("across", dealt(across))
                  .withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    kind = pa.int64() if score_type == "bigint" else pa.float64()

    def search_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right):
            query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            row, at, scores = search(_matrix(left["vector"]), query_ids,
                                     _matrix(right["vector"]), ids)
            found = [query_ids[row], ids[at], scores]
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), kind))],
                        names=["query_id", "vec_id", "score"])

    keys = ["down", "across", "length"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        search_pair, f"query_id bigint, vec_id bigint, score {score_type}")
    place = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
