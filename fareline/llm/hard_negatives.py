"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Anchors that point in similar directions share one list of candidates. The list is sorted once by how
large the inner product with any of these anchors can be: from the candidate's length and its angle to
the middle of the cluster, less the angle to the farthest anchor. Every anchor then walks down the
list and stops as soon as nothing further on can enter its results, so these are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEP = 512                     # candidates scored between two tests of who may stop
_CLUSTER = 64                   # anchors that share a list, on average
_SAFE = 2.0 ** 52               # whole numbers up to here are exact as doubles
_LARGEST = 2 ** 63 - 1
_FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _clusters(directions: np.ndarray, rounds: int = 4) -> np.ndarray:
    """The cluster of each direction, by a few rounds of spherical k-means."""
    count = max(1, len(directions) // _CLUSTER)
    centres = directions[::max(1, len(directions) // count)][:count]
    for _ in range(rounds):
        nearest = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    return np.argmax(directions @ centres.T, axis=1)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, held at the limits of a long."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _SAFE:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array(
        [[int(x) for x in row] for row in b], object).T
    return np.clip(exact, -_LARGEST, _LARGEST).astype(np.int64)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k first of each place among columns (place, score, id): high scores, then small ids."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < k]


def walk_lists(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> np.ndarray:
    """For each anchor and each of its score windows, the k best rows of one block.

    ``anchors`` has id, label, vector and the lists low and high; ``rows`` has id, label and vector.
    Returns columns (anchor row, slot, vec_id, score), a slot being a position in the lists.
    """
    vectors, others = _matrix(anchors, "vector"), _matrix(rows, "vector")
    low, high = _matrix(anchors, "low"), _matrix(anchors, "high")
    labels, ids = anchors["label"].to_numpy(), anchors["id"].to_numpy()
    other_labels, other_ids = rows["label"].to_numpy(), rows["id"].to_numpy()
    directions, lengths = _directions(vectors)
    other_directions, other_lengths = _directions(others)
    slots, clusters, results = low.shape[1], _clusters(directions), []
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        centre = _directions(directions[members].sum(axis=0, keepdims=True))[0][0]
        spread = np.arccos(np.clip(directions[members] @ centre, -1, 1)).max()
        angles = np.arccos(np.clip(other_directions @ centre, -1, 1))
        reach = other_lengths * np.cos(np.maximum(0, angles - spread))
        shared = np.argsort(-reach, kind="stable")
        found = np.zeros((3, 0), dtype=np.int64)
        limit = low[members].copy()             # below this nothing can enter a slot any more
        walking = np.arange(len(members))
        for at in range(0, len(shared), _STEP):
            # The largest product still ahead, with room for rounding; it may be negative.
            ahead = reach[shared[at]] * lengths[members[walking]]
            ahead = ahead + np.abs(ahead) * 1e-9 + 1e-3
            walking = walking[(ahead[:, None] >= limit[walking]).any(axis=1)]
            if not len(walking):
                break
            part, who = shared[at:at + _STEP], members[walking]
            scores = _products(vectors[who], others[part])
            allowed = (labels[who][:, None] == other_labels[part]) == same_label
            allowed &= ids[who][:, None] != other_ids[part]
            hits = [found]
            for slot in range(slots):
                row, column = np.nonzero(allowed & (scores >= limit[walking, slot, None])
                                         & (scores <= high[who, slot, None]))
                hits.append(np.stack([walking[row] * slots + slot, scores[row, column],
                                      other_ids[part[column]]]))
            found = _best(np.concatenate(hits, axis=1), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=limit.size) == k)
            last = np.searchsorted(found[0], full, side="right") - 1
            limit.reshape(-1)[full] = found[1, last]
        results.append(np.stack([members[found[0] // slots], found[0] % slots, found[2], found[1]]))
    return np.concatenate(results, axis=1)


def _search(anchors: DataFrame, rows: DataFrame, total: int, asked: int, k: int, same_label: bool,
            block_rows: int) -> DataFrame:
    """Let every block of anchors meet every block of rows; keep the k best of each slot."""
    down, across = (max(1, math.ceil(n / block_rows)) for n in (asked, total))

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = np.zeros((4, 0), dtype=np.int64)
        if len(left) and len(right):
            found = walk_lists(left, right, k, same_label)
        return pa.table([pa.array(left["id"].to_numpy()[found[0]], pa.int64()),
                         pa.array(found[1], pa.int32()), pa.array(found[2], pa.int64()),
                         pa.array(found[3], pa.int64())],
                        names=["anchor_id", "slot", "vec_id", "score"])

    keys = ["down", "across", "length"]
    left = anchors.withColumn("down", dealt(down)).withColumn("across", every(across))
    right = rows.withColumn("across", dealt(across)).withColumn("down", every(down))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, _FOUND)
    place = F.row_number().over(
        Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), F.asc("vec_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _percent(score: Column, percent: int, round_up: bool) -> Column:
    """``percent`` percent of a whole score, rounded to a whole number without overflow."""
    whole, rest = F.floor(score / F.lit(100).cast("decimal(3,0)")), F.pmod(score, F.lit(100))
    part = rest * percent / 100
    return (whole * percent + (F.ceil(part) if round_up else F.floor(part))).cast("bigint")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   at_least: int = 30, at_most: int = 90, scale: float = 256,
                   id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", block_rows: int = 4096) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    Components are rounded down to whole steps of 1/``scale``, and scores are whole inner products
    with the anchor. An anchor's positives are its best rows of the same label; the negatives of a
    positive are the best rows of other labels that score ``at_least`` to ``at_most`` percent of it.
    Ties go to the smaller id. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    ``is_anchor`` is a condition on the column ``id``. Rows take no part whose id, label or vector
    is null, or whose vector is empty or holds a null, NaN or infinity; only vectors of equal length
    are compared. Of rows that share an id the smallest label and vector count. A positive with a
    negative score has no negatives.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"),
                           F.col(label_column).cast("long").alias("label"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull()
                   & (F.size("vector") > 0) & usable)
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("id", "row.label", F.size("row.vector").alias("length"), F.transform(
                "row.vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
            .checkpoint())
    total, asked = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    anchors = rows.where(is_anchor)
    best = _search(anchors.withColumns({"low": F.array(F.lit(-_LARGEST)),
                                        "high": F.array(F.lit(_LARGEST))}),
                   rows, total, asked, positives, True, block_rows).where("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).alias("slot")).checkpoint()

    # A slot without a positive gets a window that no score fits.
    def window(percent: int, round_up: bool, none: int) -> Column:
        limits = [F.max(F.when(F.col("slot") == slot, _percent(
            F.col("positive_score"), percent, round_up))) for slot in range(positives)]
        return F.array(*(F.coalesce(limit, F.lit(none).cast("bigint")) for limit in limits))

    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(
        window(at_least, True, _LARGEST).alias("low"), window(at_most, False, -_LARGEST).alias("high"))
    anchors = anchors.toDF(*anchors.columns).join(windows, "id")      # told apart from ``rows``
    found = _search(anchors, rows, total, asked, negatives, False, block_rows)
    return found.join(best, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
