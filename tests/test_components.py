"""Parcel families against a union-find computed in plain Python."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.components import connected_components
from tidemark.plans.lineage import parcel_family_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comps.values() for x in members}


def run(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(df, "a", "b").collect()}


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(1000, 1000 + i) for i in range(1, 40)]
    loops = [(5000, 5000), (7, 7)]
    edges = chain + star + loops + [(30, 29), (59, 58)]
    assert run(spark, edges) == union_find(edges)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 40)), min_size=1, max_size=60))
def test_random_graphs(spark, edges):
    assert run(spark, edges) == union_find(edges)


def test_family_sizes(spark):
    rng = random.Random(7)
    edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(200)]
    lineage = spark.createDataFrame(
        [(a, b, "split") for a, b in edges] + [(edges[0][0], edges[0][1], "split")],
        "parcel_id long, parent_parcel_id long, change_type string",
    )
    uf = union_find(edges)
    sizes = {}
    for node, comp in uf.items():
        sizes[comp] = sizes.get(comp, 0) + 1
    got = {r.parcel_id: (r.family_id, r.family_size) for r in parcel_family_components(lineage).collect()}
    assert got == {n: (c, sizes[c]) for n, c in uf.items()}
