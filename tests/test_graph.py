import random

from starmill.operators.graph import bipartite_components


def smallest_reachable(edges):
    """Label of every left node, by merging edge after edge."""
    group = {}

    def root(node):
        while group.setdefault(node, node) != node:
            node = group[node]
        return node

    for left, right in edges:
        group[root(("left", left))] = root(("right", right))
    least = {}
    for left in sorted({left for left, _ in edges}, reverse=True):
        least[root(("left", left))] = left
    return {left: least[root(("left", left))] for left, _ in edges}


def test_components_of_a_star_a_chain_and_random_edges(spark):
    pick = random.Random(4)
    order = pick.sample(range(1000, 1060), 60)
    edges = [(n, 0) for n in range(5, 500)]  # most nodes meet in one
    edges += [(left, at + step) for at, left in enumerate(order, 2000) for step in (0, 1)]
    edges += [(pick.randrange(3000, 3200), pick.randrange(5000, 5200)) for _ in range(170)]
    edges += edges[:20]
    labels, right = bipartite_components(spark.createDataFrame(edges, "l long, r long"), "l", "r")
    expected = smallest_reachable(edges)
    assert {r["node"]: r["label"] for r in labels.collect()} == expected
    assert {r["node"]: r["label"] for r in right.collect()} == {r: expected[l] for l, r in edges}
