"""Approximate nearest neighbours by cosine, from a forest of sorted hash strings.

Each tree gives every vector a string of bits, the sides of random planes on which it lies, and
keeps the strings sorted, so vectors that share a prefix stand together. A query descends to its
longest matching prefix in every tree and then ascends, one bit at a time in all trees at once,
until the prefixes have gathered enough candidates. Those are compared exactly. A few hundred
vectors are compared in full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.vectors import comparable, search_blocks

_BITS = 32
_FEW = 256                      # vectors in a block that are compared without a forest


class HashForest:
    """The trees over one block of vectors; all blocks use the same planes."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * _BITS))
        self._planes = planes.astype(np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0)
        self._sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector (row) in each tree (column), first bit highest."""
        sides = vectors.astype(np.float32) @ self._planes > 0
        packed = np.packbits(sides.reshape(len(vectors), -1, _BITS), axis=2)
        return packed.view(">u4")[:, :, 0].astype(np.uint32)

    def ranges(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query, the rows of every sorted tree that share the longest prefix with which
        all trees together hold at least ``wanted`` entries (everything, if there are fewer)."""
        strings = self.strings(queries)
        low = np.zeros(strings.shape, dtype=np.int64)
        high = np.full(strings.shape, len(self.order))
        rising = np.arange(len(strings))
        for free in range(_BITS):
            tail = np.uint32((1 << free) - 1)
            for tree in range(strings.shape[1]):
                own = strings[rising, tree]
                low[rising, tree] = np.searchsorted(self._sorted[:, tree], own & ~tail, "left")
                high[rising, tree] = np.searchsorted(self._sorted[:, tree], own | tail, "right")
            rising = rising[(high - low)[rising].sum(axis=1) < wanted]
            if not len(rising):
                return low, high
        low[rising], high[rising] = 0, len(self.order)
        return low, high


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, trees: int = 40,
            effort: float = 1.0, id_column: str = "vec_id", vector_column: str = "embedding",
            block_rows: int = 4096) -> DataFrame:
    """About the ``k`` nearest vectors by cosine of every query, with exact cosines.

    ``is_query`` is a condition on the column ``id``; candidates are all other rows. Every vector
    is indexed, in blocks of about ``block_rows`` with a forest each. A query gathers tree entries
    amounting to ``effort`` times the block, many of them the same vectors; raise it for recall,
    lower it for speed. Returns query_id, rank, vec_id and score, ties going to the smaller id:
    ``k`` rows for every query, or as many as there are other vectors of its length.
    Vectors that are null, zero, or hold a null or non-finite component take no part.
    """
    rows = comparable(vectors, id_column, vector_column).where(
        F.exists("vector", lambda x: x != 0))

    def search(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray,
               ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Scaling by the largest component first keeps squares of extreme values finite.
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        block = block / np.abs(block).max(axis=1, keepdims=True)
        sizes = np.sqrt((block ** 2).sum(axis=1))
        few = len(block) <= _FEW
        if not few:
            forest = HashForest(block, trees)
            # A tree holds a vector once, so k + 1 entries a tree are k vectors besides the query.
            low, high = forest.ranges(queries, int(effort * len(block)) + trees * (k + 1))
        rows, found, scores = [], [], []
        for row, query in enumerate(queries):
            near = np.full(len(block), few)
            for tree in range(0 if few else trees):
                near[forest.order[low[row, tree]:high[row, tree], tree]] = True
            near = np.flatnonzero(near & (ids != query_ids[row]))
            cosines = block[near] @ query / sizes[near]
            if len(near) > k:
                close = cosines >= np.partition(cosines, -k)[-k] - 1e-9 * np.sqrt(query @ query)
                near = near[close]
            # Summed row by row, equal vectors get equal scores.
            cosines = (block[near] * query).sum(axis=1) / (sizes[near] * np.sqrt((query ** 2).sum()))
            best = np.lexsort((ids[near], -cosines))[:k]
            rows.append(np.full(len(best), row))
            found.append(near[best])
            scores.append(cosines[best])
        return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)

    return search_blocks(rows, is_query, search, k, "double", block_rows)
