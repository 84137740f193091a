"""Connected components of made-up graphs."""

import random

from fareline.llm.components import connected_components


def labels(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({row.node for row in found})
    return {row.node: row.label for row in found}


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(40)]
    edges = chain + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5), (300, 299)] + [
        (400 + rng.randrange(60), 400 + rng.randrange(60)) for _ in range(45)]
    expected = {x: x for edge in edges if None not in edge and edge[0] != edge[1] for x in edge}
    for _ in expected:
        for a, b in edges:
            if a in expected and b in expected:
                expected[a] = expected[b] = min(expected[a], expected[b])
    assert labels(spark, edges) == expected
    assert labels(spark, sorted(expected.items())) == {
        node: label for node, label in expected.items()}
    assert labels(spark, []) == {}
