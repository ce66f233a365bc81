"""Hard negatives against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from strand.llm.hard_negatives import deal, grow_tree, leaves_to_search, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, tag int"


def expected(rows: list[tuple], every: int, positives: int = 5, negatives: int = 3) -> Counter:
    known = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            known[i, label, tuple(math.floor(256 * float(np.float32(x))) for x in vector)] = None
    found = Counter()
    for i, label, vector in known:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, same) for j, same, v in known if j != i)
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            hard = [x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:negatives]
            found.update((i, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1))
    return found


def made_vectors() -> list[tuple]:
    """Made-up vectors around a few centres, with repeated, odd and unusable ones."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(700):
        centre = rng.choice(centres)
        rows.append((i, [x + rng.gauss(0, 0.1) for x in centre], rng.randrange(3), "own", 1))
    rows += [(1000 + i, rows[5][1], i % 4, "own", 1) for i in range(120)]
    rows += [rows[10], rows[10], (10, rows[11][1], 2, None, None), (2000, [0.0] * 6, 1, None, None), (2010, [], 1, None, None)]
    rows += [(2020, None, 1, None, None), (2030, [1.0, None], 1, None, None), (2040, [math.nan] * 6, 1, None, None)]
    return [*rows, (2050, [math.inf] * 6, 1, None, None), (2060, [0.5] * 6, None, None, None), (None, [0.5] * 6, 1, None, None)]


def test_hard_negatives(spark):
    rows = made_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, sample_rows=300, fanout=4, split_rows=20)
    assert Counter(map(tuple, found.collect())) == expected(rows, 10)


def test_no_vectors(spark):
    assert not mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count()


def test_pruned_leaves_hold_nothing_in_range():
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (8, 5))
    rows = (centres[rng.integers(0, 8, 2000)] + rng.integers(-20, 20, (2000, 5))).astype(float)
    nodes, root = grow_tree(rows[:500], fanout=5, split_rows=30)
    for node in nodes:
        size = len(node.points)
        node.near, node.far, node.norms = np.full((size, size), np.inf), np.full((size, size), -np.inf), np.zeros((2, size))

    def visit(node, part, gaps, nearest):
        for child in set(nearest.tolist()):
            norms = (part[nearest == child] ** 2).sum(1)
            node.near[:, child], node.far[:, child] = gaps[nearest == child].min(0), gaps[nearest == child].max(0)
            node.norms[:, child] = norms.min(), norms.max()

    leaf = deal(root, rows, visit)
    scores = rows[:50] @ rows.T
    high = np.sort(scores, 1)[:, -20:-19]
    searched = leaves_to_search(root, rows[:50], high * 0.9, high)
    assert sum(map(len, searched.values())) < 0.5 * 50 * len(set(leaf.tolist()))
    for anchor, at in zip(*np.nonzero((scores >= high * 0.9) & (scores <= high))):
        assert anchor in searched[leaf[at]]
