"""Exact top-k search by inner product over columnar blocks of vectors.

A block keeps its vectors dimension by dimension. For each query the products are summed over a
few dimensions at a time; what the remaining dimensions can still add is bounded by the lengths of
the remaining parts (Cauchy-Schwarz). Candidates that cannot reach the k-th best score known so far
are dropped, and the survivors are compacted before the next dimensions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.vectors import comparable, search_blocks

_DIMENSIONS = 16                # summed between two rounds of pruning
_SAFE = 2.0 ** 52               # whole numbers up to here are exact as doubles


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of a block for each query: query row, candidate row and score.

    All numbers are whole. Ties go to the smaller id, and a vector with the query's id is not a
    candidate.
    """
    columns = np.ascontiguousarray(vectors.T)
    cuts = list(range(0, len(columns), _DIMENSIONS))
    rest = np.sqrt(np.array([(columns[c:] ** 2).sum(axis=0) for c in [*cuts[1:], len(columns)]]))
    query_rest = np.sqrt([(queries[:, c:] ** 2).sum(axis=1) for c in [*cuts[1:], len(columns)]])
    firsts = queries[:, :_DIMENSIONS] @ columns[:_DIMENSIONS]
    rows, found, scores = [], [], []
    for row, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[row])
        partial = firsts[row, alive]
        if len(alive) > k:
            # Full scores of the most promising candidates give a first limit.
            likely = alive[np.argpartition(-partial, k - 1)[:k]]
            limit = (query @ columns[:, likely]).min()
        else:
            limit = -np.inf
        survivors = None
        for i, cut in enumerate(cuts):
            if i:
                part = slice(cut, cut + _DIMENSIONS)
                partial = partial + query[part] @ survivors[part]
            reach = partial + rest[i, alive] * (query_rest[i, row] * (1 + 1e-9)) + 1e-6
            keep = reach >= limit
            alive, partial = alive[keep], partial[keep]
            survivors = columns[:, alive] if survivors is None else survivors[:, keep]
        best = np.lexsort((ids[alive], -partial))[:k]
        rows.append(np.full(len(best), row))
        found.append(alive[best])
        scores.append(partial[best])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def _search_exactly(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                    ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``search_block`` for components so large that doubles would round their sums."""
    whole = np.array([[int(x) for x in vector] for vector in vectors], dtype=object)
    rows, found, scores = [], [], []
    for row, query in enumerate(queries):
        products = whole @ np.array([int(x) for x in query], dtype=object)
        order = sorted((-score, i, at) for at, (score, i) in enumerate(zip(products, ids.tolist()))
                       if i != query_ids[row])[:k]
        rows += [row] * len(order)
        found += [at for *_, at in order]
        scores += [min(max(-score, -2 ** 63), 2 ** 63 - 1) for score, *_ in order]
    return np.array(rows, int), np.array(found, int), np.array(scores, dtype=np.int64)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256,
                id_column: str = "vec_id", vector_column: str = "embedding",
                block_rows: int = 4096) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query, without error.

    Components are rounded down to whole steps of 1/``scale`` first, so scores are whole numbers.
    ``is_query`` is a condition on the column ``id``; candidates are all other rows, and only
    vectors of equal length are compared. Returns query_id, rank, vec_id and score, ties going to
    the smaller id; scores beyond a long are held at its limits.
    """
    rows = comparable(vectors, id_column, vector_column).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))

    def search(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray,
               ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        largest = np.abs(queries).max() * np.abs(block).max() * block.shape[1]
        method = search_block if largest < _SAFE else _search_exactly
        row, found, scores = method(queries, query_ids, block, ids, k)
        return row, found, scores.astype(np.int64)

    return search_blocks(rows, is_query, search, k, "bigint", block_rows)
