"""Edge cases of parsers, saved runs and streamed tables."""

from __future__ import annotations

import os

import pytest

from strand.operators.graph.pagerank import pagerank, top_ranked
from strand.plans import kv_jobs, stream_jobs
from strand.sources.csv import csv_scan
from strand.sources.json import json_scan


def lines(spark, *values):
    return spark.createDataFrame([*enumerate(values)], "line_id long, value string")


def test_csv_handles_very_many_quoted_cells_and_an_open_quote(spark):
    parsed = csv_scan(lines(spark, ",".join(['"7"'] * 20_000), '1,"2,3', '"1,2",3', '"4",,5'))
    assert [(r.line_id, r.width) for r in parsed.good.collect()] == [(0, 20_000)]
    assert {r.line_id: r.cell for r in parsed.rejects.collect()} == {1: 2, 2: 1, 3: 2}


def test_json_takes_one_complete_object_a_line(spark):
    good = ['{"id":3}\r', '\t{"id":4}\t', '{"id":"x","text":"kept"}', "{}"]
    bad = ['{"id":1} {"id":2}', '{"id":1}{"id":2}', '{"id":10} x}', '{"id":1},"end":{}', '{"id":1}] {"id":2}', "[1]", '{"id":1', "7"]
    parsed = json_scan(lines(spark, *good, *bad))
    assert {r.line_id: (r.id, r.text) for r in parsed.good.collect()} == {
        0: (3, None),
        1: (4, None),
        2: (None, "kept"),
        3: (None, None),
    }
    assert {r.line_id for r in parsed.rejects.collect()} == set(range(4, 12))


def test_json_takes_another_schema(spark):
    from pyspark.sql.types import StructType

    parsed = json_scan(lines(spark, '{"a":{"b":[1,2]}}'), schema=StructType.fromDDL("a struct<b: array<int>>"))
    assert parsed.good.select("a.b").first().b == [1, 2]


def test_nearly_equal_ranks_are_ties(spark):
    ranks = spark.createDataFrame([("b", 1.0 + 2e-15), ("a", 1.0), ("c", 1.0 + 1e-9), ("d", 0.5)], "id string, rank double")
    assert [r.id for r in top_ranked(ranks, 3).orderBy("position").collect()] == ["c", "a", "b"]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_of_several_files(spark, odd_dir, scratch_dir, files):
    pairs = spark.read.parquet(f"{odd_dir}/kv_pairs.parquet")
    pairs.repartition(files).write.parquet(f"{scratch_dir}/kv_pairs.parquet")
    streamed = stream_jobs.stream_kv_totals_job(spark, scratch_dir)
    batch = kv_jobs.sum_by_key_job(spark, scratch_dir)
    assert sorted((r[0], int(r[1])) for r in streamed.collect()) == sorted((r[0], int(r[1])) for r in batch.collect())
