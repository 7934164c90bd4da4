import random

from footfall.llm.components import connected_components


def by_hand(edges):
    label = {n: n for e in edges for n in e}
    while True:
        new = dict(label)
        for a, b in edges:
            new[a] = new[b] = min(new[a], new[b])
        if new == label:
            return label
        label = new


def test_random_graph_chain_star_and_odd_edges(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2001 + i) for i in range(50)] + [edges[0]]
    edges = [(a, b) for a, b in edges if a != b]
    table = spark.createDataFrame([*edges, (7, 7), (None, 5000), (5001, None)], "a long, b long")
    assert {r.node: r.component for r in connected_components(table).collect()} == by_hand(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
