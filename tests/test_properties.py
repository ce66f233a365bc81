"""Properties: results against brute force on generated rows, and plan shapes."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strand.operators import text
from strand.operators.graph import community as cm
from strand.session import partitioned_by
from strand.sources.csv import csv_scan
from strand.sources.text import distinct_lines

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

# Generated lines mix ASCII white space, Unicode spaces and punctuation.
line_text = st.lists(st.sampled_from(list("ab A.,\t\r\x0b\x0c　é")), max_size=30).map("".join)


@SETTINGS
@given(st.lists(line_text, max_size=25))
def test_word_count_equals_brute_force(spark, lines):
    rows = [(i, v) for i, v in enumerate(lines)] + [(0, lines[0])] if lines else []
    df = spark.createDataFrame(rows, "line_id bigint, value string")
    got = dict(text.word_count(distinct_lines(df)).collect())
    want = Counter(t for v in lines for t in re.split(r"[ \t\n\x0b\x0c\r]+", v) if t)
    assert got == dict(want)
    assert sum(got.values()) == sum(want.values())


cell = st.one_of(
    st.integers(-(2**31), 2**31 - 1).map(str),
    st.integers(-(2**31), 2**31 - 1).map(lambda n: f'"{n}"'),
    st.sampled_from(["1.5", "", " 7", "x", "99999999999"]),
)


@SETTINGS
@given(st.lists(st.lists(cell, min_size=1, max_size=5), min_size=1, max_size=15))
def test_csv_scan_equals_python_csv(spark, records):
    lines = [",".join(r) for r in records]
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)], "line_id bigint, file_name string, value string")
    p = csv_scan(df)
    got = {r.line_id: list(r.cells) for r in p.good.collect()}
    want = {}
    for i, line in enumerate(lines):
        if line == "":
            continue
        cells = next(csv.reader(io.StringIO(line)))
        if all(re.fullmatch(r"-?[0-9]+", c) and -(2**31) <= int(c) < 2**31 for c in cells):
            want[i] = [int(c) for c in cells]
    assert got == want
    assert p.good.count() + p.rejects.count() == len(lines)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _ring_graph(spark, weight):
    """A hub with 40 neighbours in a ring, all edges of one weight."""
    pairs = [(1, i) for i in range(2, 42)] + [(i, i + 1) for i in range(2, 41)]
    edges = spark.createDataFrame([(a, b, weight) for a, b in pairs], "src bigint, dst bigint, weight bigint")
    g = cm.build_graph(edges)
    return cm.Graph(vertices=g.vertices.select("id", "internal_weight", "node_weight"), edges=g.edges)


def test_large_tables_get_more_partitions_and_stay_in_place(spark):
    table = spark.range(100).withColumn("other", F.col("id") % 7)
    dealt = partitioned_by(table, "other", rows_per_partition=10)
    assert (dealt.rdd.getNumPartitions(), partitioned_by(table, "other").rdd.getNumPartitions()) == (10, 4)
    sums = table.groupBy("other").agg(F.sum("id").alias("total"))
    joined = dealt.hint("merge").join(sums, "other")
    assert joined.count() == 100
    assert re.search(r"SortMergeJoin \[other#.*\n.*Sort \[other#.*\n.*Filter .*\n.*Scan ExistingRDD", _plan(joined))
