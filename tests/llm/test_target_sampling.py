"""The draw toward a target corpus against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strand.llm.target_sampling import cutoff, draw_toward_target, ranked

from .conftest import pairs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def features(text: str | None, longest: int) -> list[str]:
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_drawn_documents(spark, documents, longest):
    target = spark.createDataFrame([("alpha beta of the the",), ("OF gamma-日本 e",), (None,)], "text string")
    rows = draw_toward_target(documents, target, percent=30, longest=longest, buckets=500).collect()

    def counts(texts) -> Counter:
        return Counter(zlib.crc32(f.encode()) % 500 for text in texts for f in features(text, longest))

    every, wanted = counts(text for _, text in pairs(documents)), counts(row.text for row in target.collect())
    s, t = sum(every.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 500) / ((every[b] + 1) * (t + 500)))) for b in range(500)]
    expected = []
    for doc_id, text in pairs(documents):
        gains = [gain[zlib.crc32(f.encode()) % 500] for f in features(text, longest)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((doc_id, len(gains), weight, score, len(features(text, 1)) >= 20))
    assert Counter(tuple(row)[:4] for row in rows) == Counter(row[:4] for row in expected)
    best = sorted((row for row in expected if row[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = sorted((row for row in rows if row.rank), key=lambda r: r.rank)
    assert [row.rank for row in drawn] == list(range(1, 30 * len(best) // 100 + 1))
    assert [(row.score, row.doc_id) for row in drawn] == [(row[3], row[0]) for row in best[: len(drawn)]]


@pytest.mark.parametrize("highest", [0, 3, 10**6])
def test_cutoff_in_rounds(spark, highest):
    rng = random.Random(highest)
    rows = [(rng.randint(0, highest), rng.randint(0, 2 * highest)) for _ in range(700)]
    scores = spark.createDataFrame(rows, "score bigint, key bigint").repartition(5)
    best = sorted(rows, key=lambda r: (-r[0], r[1]))
    for wanted in (1, 333, 700):
        assert cutoff(scores, wanted, rows_at_once=40) == best[wanted - 1]


def test_ranks_run_through_all_parts(spark):
    rows = ranked(spark.range(5000).repartition(7), F.col("id").desc()).collect()
    assert sorted((row.rank, row.id) for row in rows) == [(i + 1, 4999 - i) for i in range(5000)]
