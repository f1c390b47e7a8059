import random

from keyfold.llm.graph import connected_components


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(300, 400)] + [(-5, 3), (3, -5), (9, 9)]
    edges += [(rng.randint(500, 700), rng.randint(500, 700)) for _ in range(90)]
    rng.shuffle(edges)
    smallest = {node: node for edge in edges for node in edge}
    for _ in smallest:
        for a, b in edges:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    linked = {node for a, b in edges if a != b for node in (a, b)}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(linked)
    assert {row.node: row.component for row in found} == {node: smallest[node] for node in linked}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
