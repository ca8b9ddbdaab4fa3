"""Connected components against a union-find over small graphs."""

import random

from rxflow.operators.graph import connected_components, link_components


def expected_components(links):
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in parent}


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(300)]
    rows = link_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in rows} == dict.fromkeys(range(301), 0)


def test_random_links_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links = [(a, b) for a, b in links if a != b] + [(500, n) for n in range(501, 560)]
    rows = link_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in rows} == expected_components(links)


def test_no_links_give_no_rows(spark):
    links = spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")
    assert link_components(links, "a", "b").count() == 0


def test_shared_keys_link_nodes(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "node string")
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", None)], "node string, key string")
    rows = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert rows == {"a": "a", "b": "a", "c": "a", "d": "d"}
