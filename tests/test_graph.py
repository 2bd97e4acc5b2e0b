"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from shopframe.operators.graph import connected_components


def plain_components(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


CHAIN = [(i, i + 1) for i in range(40)]
HUB = [(7, i) for i in range(100, 400)]
RANDOM = [(random.Random(5).randrange(900) * i % 997, i) for i in range(600)]


@pytest.mark.parametrize("edges", [CHAIN, HUB, RANDOM, CHAIN + HUB, [(1, 1), (None, 2), (5, 4), (4, 5), (5, 4)]])
def test_components_equal_union_find(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    got = [tuple(r) for r in connected_components(df).collect()]
    assert len(got) == len(dict(got))
    assert dict(got) == plain_components(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
