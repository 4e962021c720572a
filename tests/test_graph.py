"""Connected components against a union-find, long chains included."""

import random

from gardien.functions.graph import connected_components


def expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(1000, 1300)]
    star = [(5000 + i, 5000) for i in range(400)]
    loose = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(150)]
    edges = [e for e in chain + star + loose * 2 if e[0] != e[1]]
    rows = connected_components(spark.createDataFrame([*edges, (7000, 7000)], "u long, v long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "u long, v long")).collect() == []
