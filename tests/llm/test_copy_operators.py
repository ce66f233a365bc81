"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from strand.llm.components import connected_components
from strand.llm.exact_copies import RadixTrie, drop_exact_copies, label_exact_copies
from strand.llm.near_copies import (
    drop_near_copies,
    fingerprint_keys,
    golay_indices,
    label_near_copies,
    links_in_groups,
    near_fingerprints,
)
from strand.llm.repeated_passages import _unpack, dealt_windows, remove_repeated_passages, repeated_ranges, windows_of

from .conftest import pairs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@settings(max_examples=100, deadline=None)
@given(st.lists(st.binary(max_size=6) | st.text("ab", max_size=8).map(str.encode), max_size=40))
def test_trie_has_one_terminal_for_each_string(keys):
    trie = RadixTrie()
    nodes = {}
    for key in keys:
        node = trie.terminal(key)
        assert nodes.setdefault(key, node) is node
    assert len({id(node) for node in nodes.values()}) == len(nodes)


def test_exact_copies(documents):
    rows = label_exact_copies(documents).collect()
    groups = defaultdict(list)
    for doc_id, text in pairs(documents):
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    assert Counter((r.text_sha256, r.doc_id) for r in rows) == Counter((d, i) for d, ids in groups.items() for i in ids)
    for r in rows:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(dict.fromkeys(groups, 1))


def test_dropping_exact_copies_keeps_whole_rows(documents):
    left = drop_exact_copies(documents, keep="smallest")
    assert left.columns[:-1] == documents.columns
    rows, whole = left.collect(), {tuple(row) for row in documents.collect()}
    assert all(tuple(row)[:-1] in whole for row in rows)
    ids = defaultdict(list)
    for doc_id, text in pairs(documents):
        ids[text or ""].append(doc_id)
    smallest = {text: min((i for i in own if i is not None), default=None) for text, own in ids.items()}
    assert Counter((row["text"] or "", row["doc_id"], row[-1]) for row in rows) == Counter(
        (text, i, len(ids[text])) for text, i in smallest.items()
    )


def simhash(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0


def reachable(nodes: list[int], near) -> dict[int, int]:
    """The smallest node of each node's component."""
    group = {node: node for node in nodes}
    for a in nodes:
        for b in nodes:
            if near(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {node: low if own == high else own for node, own in group.items()}
    return group


def test_near_copies(documents):
    docs = pairs(documents)
    prints = [simhash(text) for _, text in docs]
    group = reachable(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 2)
    lowest = {}
    for (doc_id, _), print_ in zip(docs, prints):
        lowest.setdefault(group[print_], []).append(doc_id)
    lowest = {key: min((i for i in ids if i is not None), default=None) for key, ids in lowest.items()}
    wanted = Counter((doc_id, f"{p:016x}", lowest[group[p]]) for (doc_id, _), p in zip(docs, prints))
    assert Counter(map(tuple, label_near_copies(documents).collect())) == wanted

    left = drop_near_copies(documents)
    assert left.columns == documents.columns
    assert Counter(group[simhash(row["text"])] for row in left.collect()) == Counter(dict.fromkeys(lowest, 1))
    assert Counter(row["doc_id"] for row in left.collect()) == Counter(lowest.values())


def test_golay_indices_meet_within_one_bit():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3_000)
    others = words ^ (np.int64(1) << rng.integers(0, 23, 3_000))
    for a, b in zip(golay_indices(words).tolist(), golay_indices(others).tolist()):
        assert set(a) & set(b)


def test_keys_meet_within_two_bits():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 64, 2_000, np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 2_000, np.uint64) for _ in range(2)]
    own, other = (fingerprint_keys(p) for p in (prints, prints ^ flips[0] ^ flips[1]))
    for i in range(2_000):
        assert set(own[0][own[1] == i]) & set(other[0][other[1] == i])


def test_large_groups_of_near_fingerprints_link_like_all_pairs(spark):
    rng = random.Random(3)
    prints = {0}
    while len(prints) < 400:  # a cloud around a few centres, most of it in one bucket
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints = sorted(prints)
    far = [p ^ 0xFFFF0000FFFF for p in prints[:100]]
    every = sorted({*prints, *far})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in every]
    links = near_fingerprints(spark.createDataFrame(signed, "fingerprint bigint"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    sign = dict(zip((s for s, in signed), every))
    groups = reachable(every, lambda a, b: (a ^ b).bit_count() <= 2)
    together = defaultdict(set)
    for s, p in sign.items():
        together[found.get(s, s)].add(p)
    assert sorted(map(sorted, together.values())) == sorted(
        sorted(p for p in every if groups[p] == g) for g in set(groups.values())
    )

    keys = np.zeros(len(every), np.int64)
    a, b = links_in_groups(keys, np.array(every, np.uint64), 2)
    assert len(a) < len(every)


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(4).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (7, 7), (None, 3), (100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 60)}, 101: 100}


def test_repeated_passages(documents):
    docs = [(doc_id, WORD.findall(text or "")) for doc_id, text in pairs(documents)]
    order = {None: 1 << 63}
    first: dict[tuple, int] = {}
    for doc_id, words in docs:
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(first.get(window, 1 << 64), order.get(doc_id, doc_id))
    wanted = Counter()
    for doc_id, words in docs:
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < order.get(doc_id, doc_id):
                gone.update(range(i, i + 13))
        wanted[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(documents).collect())) == wanted


def test_windows_around_a_frequent_phrase_spread_over_buckets(spark):
    rng = random.Random(6)
    phrases = [f"at the {noun}" for noun in ("end", "time", "top", "door", "sea", "inn", "gate", "well", "mill", "fair")]
    # The phrase of the lowest hash is the likeliest minimiser.
    phrase = min(phrases, key=lambda p: windows_of([p.encode()], 3).minimisers[0])

    def around(n: int) -> str:
        before, after = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for _ in range(2))
        return f"{before} {phrase} {after}"

    passages = [around(9) for _ in range(40)]
    texts = [f"{i} {rng.choice(passages)} {around(12)}" for i in range(4_000)]
    texts += [" ".join([phrase] * 9)] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).cache()

    held = Counter()
    for row in dealt_windows(docs, 13, 40_000).where("packed is not null").collect():
        held[row.bucket] += sum(map(len, _unpack(row.packed)[3]))
    assert len(held) > 50 and max(held.values()) < 3 * 40_000

    def covered(ranges):
        return {(r.key, r.tag, at) for r in ranges.collect() for at in range(r.start, r.stop)}

    assert covered(repeated_ranges(docs, 13, 40_000)) == covered(repeated_ranges(docs, 13)) != set()
