"""Lightest ways through weighted graphs against a search from one vertex at a time."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

from strand.operators.graph.ways import lightest_ways
from strand.plans import edge_jobs


def plain_ways(edges: list[tuple], starts: set) -> Counter:
    around, found = defaultdict(list), Counter()
    for a, b, weight in edges:
        if None not in (a, b, weight):
            around[a].append((b, weight))
            around[b].append((a, weight))
    for start in starts:
        settled, queue = set(), [(0, start)]
        while queue:
            distance, v = heapq.heappop(queue)
            if v not in settled:
                settled.add(v)
                found[start, v, distance] += 1
                for other, weight in around[v]:
                    heapq.heappush(queue, (distance + weight, other))
    return found


def test_made_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60), rng.randrange(12)) for _ in range(110)]
    edges += [(0, i, 20) for i in range(60)] + [(70, 71, 1), (71, 71, 0), (None, 0, 1), (0, 72, None)]
    table = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    starts = spark.createDataFrame([(0,), (5,), (5,), (70,), (99,), (None,)], "id bigint")
    expected = plain_ways(edges, {0, 5, 70, 99})
    for layout in ({"rows_per_task": 20}, {"width": 50}):
        assert Counter(map(tuple, lightest_ways(table, starts, **layout).collect())) == expected
    assert lightest_ways(table, starts.limit(0)).count() == 0


def test_edge_lines(spark, sf_small):
    g = edge_jobs.graph_of(spark, sf_small)
    heaviest = sorted((-r.node_weight, r.id) for r in g.vertices.collect())[:5]
    expected = plain_ways([tuple(row) for row in g.edges.collect()], {v for _, v in heaviest})
    assert Counter(map(tuple, edge_jobs.weighted_distances_job(spark, sf_small).collect())) == expected
