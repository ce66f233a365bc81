"""Repeated byte strings against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strand.llm.repeated_bytes import _nearest_smaller, remove_repeated_bytes, repeated_in_group, stretches_of

from .conftest import pairs


def expected(docs: list[tuple], size: int, keep_first: bool) -> Counter:
    places = defaultdict(list)
    texts = [(float("inf") if i is None else i, (text or "").encode()) for i, text in docs]
    for n, (key, data) in enumerate(texts):
        for at in range(len(data) - size + 1):
            places[data[at : at + size]].append((key, at, n))
    rows = Counter()
    for n, ((doc_id, _), (key, data)) in enumerate(zip(docs, texts)):
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - size + 1):
            same = places[data[at : at + size]]
            if len(same) > 1 and (not keep_first or min(same)[:2] < (key, at)):
                gone[at : at + size] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        rows[doc_id, len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), kept] += 1
    return rows


@pytest.mark.parametrize("at_once", [1000, 1])
def test_removing_every_copy(documents, at_once):
    rows = remove_repeated_bytes(documents, 60, keep_first=False, stretches_at_once=at_once).collect()
    assert Counter((*row[:4], bytes(row[4])) for row in rows) == expected(pairs(documents), 60, False)


@pytest.mark.parametrize("at_once", [1000, 1])
def test_keeping_the_first_copy(spark, at_once):
    passage, period = "0123456789 and some more of it", "ab" * 40
    texts = [passage + "x", "y" + passage, "z" + passage + "x", period, "", None, "q" + period + passage, passage[:19]]
    docs = [(10 - i, text) for i, text in enumerate(texts)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    rows = remove_repeated_bytes(table, 20, stretches_at_once=at_once).collect()
    assert Counter((*row[:4], bytes(row[4])) for row in rows) == expected(docs, 20, True)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=40))
def test_nearest_smaller(values):
    found = _nearest_smaller(np.array(values, np.int64)).tolist()
    assert found == [max((j for j in range(i) if values[j] < v), default=-1) for i, v in enumerate(values)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab", max_size=60).map(str.encode), min_size=1, max_size=5))
def test_stretches_hold_every_window_with_its_gram(parts):
    found, grams, count = stretches_of(parts, 9), {}, 0
    for part, at, windows, gram in zip(*(found[name].tolist() for name in ("part", "at", "windows", "gram"))):
        for i in range(at, at + windows):
            assert grams.setdefault(parts[part][i : i + 9], gram) == gram
            count += 1
    assert count == sum(max(len(part) - 8, 0) for part in parts)


def test_group_of_one_document_with_itself():
    assert repeated_in_group([(1, 0, 0, b"abcabc"), (1, 0, 9, b"cab")], 3, keep_first=True) == [(1, 0, 3, 6), (1, 0, 9, 12)]
