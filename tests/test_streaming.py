"""Streaming jobs: results equal the batch jobs, across stops and restarts.

Each test copies one table into a scratch folder as several Parquet files,
streams the first files, stops, adds the rest, resumes, and runs once more
with nothing new; the final table must equal the batch result.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from strand.operators import text
from strand.operators.graph.community import merge_parallel_edges
from strand.operators.tweets import latest_status_rows
from strand.plans import kv_jobs
from strand.sources.edges import edge_list_parse
from strand.sources.json import json_scan
from strand.sources.text import distinct_lines
from strand.streaming import jobs as sj


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files in ``dest`` (not yet visible) and return them."""
    table = pq.read_table(src)
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(dest, exist_ok=True)
    staged = []
    for i in range(parts):
        path = os.path.join(dest, f".stage-{i:03d}")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def _publish(staged: str, dest: str, i: int) -> None:
    os.link(staged, os.path.join(dest, f"part-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run_in_two_steps(spark, data, name, scratch, run):
    src = os.path.join(data, f"{name}.parquet")
    incoming = os.path.join(scratch, "incoming")
    staged = _split(src, incoming, 3)
    folders = sj.StreamFolders(os.path.join(scratch, "job"))
    _publish(staged[0], incoming, 0)
    run(sj.stream_files(spark, incoming, "part-*.parquet", max_files=1), folders)
    for i in (1, 2):
        _publish(staged[i], incoming, i)
    out = run(sj.stream_files(spark, incoming, "part-*.parquet", max_files=1), folders)
    again = run(sj.stream_files(spark, incoming, "part-*.parquet", max_files=1), folders)
    return out, again, src


def test_word_count_stream_survives_restart(spark, odd_dir, scratch_dir):
    out, again, src = _run_in_two_steps(spark, odd_dir, "text_lines", scratch_dir, sj.word_count_stream)
    want = _rows(text.word_count(distinct_lines(spark.read.parquet(src))))
    assert _rows(sj.resolved(spark, out).select("word", "count")) == want
    assert _rows(sj.resolved(spark, again).select("word", "count")) == want


def test_blank_line_stream_survives_restart(spark, odd_dir, scratch_dir):
    out, _, src = _run_in_two_steps(spark, odd_dir, "text_lines", scratch_dir, sj.blank_line_count_stream)
    want = text.blank_line_count(distinct_lines(spark.read.parquet(src))).first()[0]
    assert sj.read_blank_line_count(spark, out).first()[0] == want


def test_edge_merge_stream_survives_restart(spark, odd_dir, scratch_dir):
    out, _, src = _run_in_two_steps(spark, odd_dir, "edge_lines", scratch_dir, sj.edge_merge_stream)
    want = _rows(merge_parallel_edges(edge_list_parse(spark.read.parquet(src)).good))
    assert _rows(sj.resolved(spark, out).select("src", "dst", "weight", "lines")) == want
    rejects = spark.read.parquet(os.path.join(scratch_dir, "job", "rejects"))
    assert rejects.count() == edge_list_parse(spark.read.parquet(src)).rejects.count()


def test_kv_totals_stream_survives_restart(spark, odd_dir, scratch_dir):
    out, _, src = _run_in_two_steps(spark, odd_dir, "kv_pairs", scratch_dir, sj.kv_totals_stream)
    want = _rows(kv_jobs.sum_by_key(spark.read.parquet(src)))
    assert _rows(sj.resolved(spark, out).select("key", "total", "pairs")) == want


def test_tweet_upsert_stream_survives_restart(spark, odd_dir, scratch_dir):
    out, _, src = _run_in_two_steps(spark, odd_dir, "tweet_lines", scratch_dir, sj.tweet_upsert_stream)
    want = _rows(latest_status_rows(json_scan(spark.read.parquet(src)).good))
    assert _rows(sj.resolved(spark, out)) == want


def test_tweet_ingest_stream_stores_each_line_once(spark, odd_dir, scratch_dir):
    out, _, src = _run_in_two_steps(spark, odd_dir, "tweet_lines", scratch_dir, sj.tweet_ingest_stream)
    stored = spark.read.parquet(out)
    want = json_scan(spark.read.parquet(src)).good
    assert stored.count() == want.count() == stored.select("line_id").distinct().count()
    assert _rows(stored.select("line_id", "id")) == _rows(want.select("line_id", "id"))


def test_hourly_stream_counts_every_message_in_one_batch(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F

    from strand.functions.times import parse_created_at

    src = os.path.join(odd_dir, "tweet_lines.parquet")
    t = sj.messages_per_user_hour_stream(
        sj.stream_files(spark, odd_dir, "tweet_lines.parquet"), sj.StreamFolders(os.path.join(scratch_dir, "h"))
    )
    got = sj.resolved(spark, t).agg(F.sum("messages")).first()[0]
    docs = json_scan(spark.read.parquet(src)).good
    want = (
        docs.where(F.col("id").isNotNull() & F.col("user.id").isNotNull() & parse_created_at(F.col("createdAt")).isNotNull())
        .select("id").distinct().count()
    )
    assert got == want


@pytest.mark.parametrize(
    "job,sql",
    [
        ("stream_word_count_job", "WORD_COUNTS_SQL"),
        ("stream_blank_line_count_job", "BLANK_LINE_COUNT_SQL"),
        ("stream_edge_merge_job", "MERGED_EDGES_SQL"),
        ("stream_kv_totals_job", "SUM_BY_KEY_SQL"),
        ("stream_tweet_ingest_job", "STORED_STATUS_SQL"),
        ("stream_tweet_upsert_job", "LATEST_STATUS_SQL"),
    ],
)
def test_stream_jobs_match_sql(spark, odd_dir, job, sql):
    from strand.plans import edge_jobs, kv_jobs, stream_jobs, text_jobs, tweet_jobs
    from tests.oracle import assert_same_rows

    statements = {m: getattr(mod, m) for mod in (edge_jobs, kv_jobs, stream_jobs, text_jobs, tweet_jobs)
                  for m in dir(mod) if m.endswith("_SQL")}
    assert_same_rows(getattr(stream_jobs, job)(spark, odd_dir), odd_dir, statements[sql])
