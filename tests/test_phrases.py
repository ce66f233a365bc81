"""Phrase search against brute force."""

from __future__ import annotations

import json
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from strand.plans import text_jobs


def expected(lines: list[tuple], phrases: set[tuple]) -> Counter:
    by_first = defaultdict(list)
    for phrase in phrases:
        by_first[phrase[0]].append(phrase)
    found = Counter()
    for line_id, source_file, line_no, value in set(lines):
        words = tuple(w for w in re.split(r"[ \t\n\x0B\f\r]+", value) if w)
        for i, word in enumerate(words):
            found.update((" ".join(p), line_id, i + 1, source_file, line_no) for p in by_first[word] if words[i : i + len(p)] == p)
    return found


def test_status_texts_in_text_lines(spark, sf_small):
    lines = [tuple(r) for r in spark.read.parquet(sf_small + "/text_lines.parquet").select("line_id", "source_file", "line_no", "value").collect()]
    phrases = set()
    for row in spark.read.parquet(sf_small + "/status_feed.parquet").collect():
        try:
            text = json.loads(row.value).get("text")
        except ValueError:
            continue
        phrases |= {words} if (words := tuple(w for w in re.split(r"[ \t\n\x0B\f\r]+", text or "") if w)) else set()
    assert Counter(map(tuple, text_jobs.phrase_search_job(spark, sf_small).collect())) == expected(lines, phrases)
