"""Lightest spanning forests against taking edges one by one."""

from __future__ import annotations

import random

import pytest

from strand.operators.graph.forest import lightest_forest
from strand.plans import edge_jobs


def plain_forest(edges: list[tuple]) -> set[tuple]:
    """Edges from light to heavy, each kept if its ends aren't connected yet."""
    part, kept = {}, set()

    def top(v):
        while part.setdefault(v, v) != v:
            v = part[v]
        return v

    for weight, a, b in sorted((w, min(a, b), max(a, b)) for a, b, w in edges if None not in (a, b, w)):
        if top(a) != top(b):
            part[top(a)] = top(b)
            kept.add((a, b, weight))
    return kept


def forest(edges) -> set[tuple]:
    found = [tuple(row) for row in edges.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_made_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(80), rng.randrange(80), rng.randrange(5)) for _ in range(130)]
    edges += [(100 + i, 101 + i, 9 - i % 2) for i in range(40)]  # a long chain
    edges += [(200, 201 + i, 3) for i in range(60)]  # a hub
    edges += [(300, 300, 1), (301, 302, 5), (302, 301, 4), (301, 302, 4), (None, 1, 1), (2, None, 1), (303, 304, None), (-5, 0, -2)]
    table = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    assert forest(lightest_forest(table)) == plain_forest(edges)
    assert forest(lightest_forest(table.limit(0))) == set()


def test_edge_lines(spark, sf_small):
    edges = [tuple(row) for row in edge_jobs.graph_of(spark, sf_small).edges.collect()]
    assert forest(edge_jobs.spanning_forest_job(spark, sf_small)) == plain_forest(edges)
