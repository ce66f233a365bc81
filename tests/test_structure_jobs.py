"""Site structure, closeness, core numbers and similar names against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from strand.operators.graph.strong import site_structure
from strand.operators.names import similar_names
from strand.plans import people_jobs

from .oracle import assert_same_rows


def hops(links: dict, start) -> dict:
    found, new = {start: 0}, [start]
    while new:
        new = [b for a in new for b in links[a] if b not in found and not found.update({b: found[a] + 1})]
    return found


def structure(links: set[tuple], pages: set) -> dict:
    after, before = defaultdict(set), defaultdict(set)
    for a, b in links:
        after[a].add(b)
        before[b].add(a)
    reach = {p: set(hops(after, p)) for p in pages}
    group = {p: min(q for q in reach[p] if p in reach[q]) for p in pages}
    sizes = Counter(group.values())
    core = min(sizes, key=lambda g: (-sizes[g], g))

    def part(p) -> str:
        return "core" if group[p] == core else "in" if core in reach[p] else "out" if p in reach[core] else "other"

    return {p: (group[p], sizes[group[p]], part(p)) for p in pages}


def closeness(links: set[tuple], pages: set) -> dict:
    before = defaultdict(set)
    for a, b in links:
        before[b].add(a)
    return {p: sum(1 / n for n in hops(before, p).values() if n) for p in pages}


def made_links(seed: int) -> tuple[set, set]:
    """Made-up links: random ones, two separate circles with a bridge, a chain and a page alone."""
    rng = random.Random(seed)
    links = {(f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(45)}
    for name, size in (("x", 7), ("y", 7)):
        links |= {(f"{name}{i}", f"{name}{(i + 1) % size}") for i in range(size)}
    links |= {("x0", "y0"), ("y3", "a"), ("a", "b"), ("b", "c"), ("r1", "x2"), ("é", "é")}
    return links, {p for link in links for p in link} | {"alone"}


def tables(spark, links: set, pages: set):
    return spark.createDataFrame([*links, *list(links)[:5]], "src string, dst string"), spark.createDataFrame([(p,) for p in pages], "src string")


@pytest.mark.parametrize("seed", [1, 2])
def test_site_structure(spark, seed):
    links, pages = made_links(seed)
    found = site_structure(*tables(spark, links, pages)).collect()
    assert len(found) == len(pages)
    assert {r.id: (r.group_id, r.group_pages, r.part) for r in found} == structure(links, pages)


def cores(edges: set[tuple]) -> dict:
    around = defaultdict(set)
    for a, b in edges:
        around[a] |= {b} - {a}
        around[b] |= {a} - {b}
    left, core, k = {v: set(n) for v, n in around.items()}, {}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = (len(around[v]), k)
        for n in left.pop(v):
            left[n].discard(v)
    return core


def test_similar_names(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same_rows(people_jobs.similar_names_job(spark, folder), folder, people_jobs.SIMILAR_NAMES_SQL)
    # made-up names
    names = ["", "a", "b", "ab", "ba", "🙂a", "🙂b", "aab", "aaab", None, "a", "abc ", "abc", "Abc"]
    found = similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    pairs = {("", "a"), ("", "b"), ("a", "b"), ("a", "ab"), ("b", "ab"), ("a", "ba"), ("b", "ba"), ("a", "🙂a"), ("b", "🙂b"), ("🙂a", "🙂b")}
    pairs |= {("ab", "aab"), ("aab", "aaab"), ("ab", "abc"), ("abc", "abc "), ("abc", "Abc"), ("ba", "🙂a"), ("ab", "🙂b")}
    assert {(r.name_a, r.name_b) for r in found} == {tuple(sorted(pair)) for pair in pairs}
    assert len(found) == len({(r.name_a, r.name_b) for r in found})
    assert {r.people_a for r in found if r.name_a == "a"} == {2}
