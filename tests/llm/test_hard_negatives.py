"""Hard negatives against brute force. All vectors are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from fareline.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows, is_anchor):
    rows = [(i, [math.floor(x * 256) for x in v], label) for i, v, label in rows]

    def ranked(anchor, candidates):
        scored = [(sum(a * b for a, b in zip(anchor[1], v)), i) for i, v, _ in candidates]
        return sorted(scored, key=lambda x: (-x[0], x[1]))

    for anchor in filter(lambda row: is_anchor(row[0]), rows):
        same = [r for r in rows if r[2] == anchor[2] and r[0] != anchor[0]]
        other = ranked(anchor, [r for r in rows if r[2] != anchor[2]])
        for score, positive in ranked(anchor, same)[:5]:
            fit = [x for x in other if 30 * score <= 100 * x[0] <= 90 * score][:10]
            yield from ((anchor[0], positive, rank + 1, i, score, s)
                        for rank, (s, i) in enumerate(fit))


def found(spark, rows, anchor_every, **options):
    table = spark.createDataFrame([(*row, "own") for row in rows], ROWS)
    return sorted(map(tuple, hard_negatives(
        table, F.col("id") % anchor_every == 0, **options).collect()))


def test_equal_to_brute_force_over_many_blocks_and_clusters(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 10))
    vectors = centres[rng.integers(12, size=900)] + rng.normal(scale=0.3, size=(900, 10))
    vectors[300:500] = vectors[300]                     # many copies, so many ties
    rows = [(i, [float(x) for x in v], int(rng.integers(4))) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (910, [None] * 10, 1), (920, [math.nan] * 10, 1),
           (930, [math.inf] * 10, 1), (940, rows[0][1], None), (None, rows[0][1], 1), (950, [], 1)]
    expected = sorted(brute_force(rows, lambda i: i % 5 == 0))
    assert len(expected) > 1000
    assert found(spark, rows + odd + rows[:50], 5, block_rows=100) == expected


def test_huge_components_negative_scores_and_empty_tables(spark):
    rows = [(i, [(-1.0) ** i * 2.0 ** (15 + i), 2.0 ** 20], i // 2 % 2) for i in range(12)]
    assert found(spark, rows, 2) == sorted(brute_force(rows, lambda i: i % 2 == 0))
    apart = [(0, [1.0], 0), (1, [-1.0], 0), (2, [-0.5], 1), (3, [1.0, 1.0], 1)]
    assert found(spark, apart, 1) == []
    assert found(spark, [], 1) == []
