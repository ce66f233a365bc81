"""Related pages against SQL over all pairs, and on made graphs with broad sources."""

from __future__ import annotations

import random
from collections import defaultdict
from math import sqrt

import pytest

from strand.operators.graph.related import related_pages


def plain_related(links: list[tuple], top: int) -> list[tuple]:
    sources = defaultdict(set)
    for src, dst in links:
        if None not in (src, dst):
            sources[dst].add(src)
    out = []
    for page, own in sources.items():
        shared = [(q, len(own & s), len(own & s) / sqrt(len(own) * len(s))) for q, s in sources.items() if q != page and own & s]
        shared.sort(key=lambda row: (-row[2], row[0]))
        out += [(page, i, *row) for i, row in enumerate(shared[:top], 1)]
    return sorted(out)


def test_small_case(spark):
    links = spark.createDataFrame([tuple(x) for x in ("AB", "AC", "BA", "BC", "CA", "CB", "CD")], "src string, dst string")
    assert [r.related for r in related_pages(links).where("id = 'A'").orderBy("rank").collect()] == ["D", "B", "C"]


@pytest.mark.parametrize("top", [1, 3])
def test_broad_sources_and_equal_pages(spark, top):
    rng = random.Random(top)
    pages = [f"p{i}" for i in range(60)]
    links = [("hub", p) for p in pages] + [("second", p) for p in pages[:40]] + [("third", p) for p in pages[20:50]]
    links += [(f"s{rng.randrange(15)}", rng.choice(pages[:35])) for _ in range(90)]
    links += [("lone", "only"), ("hub", "hub"), (None, "p1"), ("hub", None), ("", "p2"), ("hub", ""), ("hub", "é")]
    found = related_pages(spark.createDataFrame(links, "src string, dst string"), top=top)
    assert sorted(map(tuple, found.collect())) == plain_related(links, top)


def test_pairs_carry_numbers_and_no_names(spark):
    """Pairs outnumber the links by far; with a name at each end they were most of what is shuffled."""
    links = [(f"s{i % 7}", f"p{i % 11}") for i in range(60)]
    plan = related_pages(spark.createDataFrame(links, "src string, dst string"))._jdf.queryExecution().optimizedPlan()
    nodes, pairs = [plan], []
    while nodes:
        node = nodes.pop()
        types = {node.output().apply(i).name(): node.output().apply(i).dataType().simpleString() for i in range(node.output().size())}
        pairs += [types] if {"set", "other_set", "shared"} <= types.keys() else []
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert pairs and all("string" not in types.values() for types in pairs)


def test_no_links(spark):
    assert related_pages(spark.createDataFrame([], "src string, dst string")).count() == 0
