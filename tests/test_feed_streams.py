"""Streams of delivered messages: sessions, repeated deliveries and late messages."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from strand.operators.sessions import author_sessions
from strand.plans import stream_jobs
from strand.streaming import jobs as sj

from .oracle import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (stream_jobs.stream_author_sessions_job, stream_jobs.AUTHOR_SESSIONS_SQL),
        (stream_jobs.stream_resend_growth_job, stream_jobs.RESEND_GROWTH_SQL),
    ],
)
def test_feed_job_matches_sql(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_order_and_division_of_batches_change_nothing(spark, sf_mid, scratch_dir):
    table = pq.read_table(os.path.join(sf_mid, "status_feed.parquet"))
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    results = []
    for i in (2, 0, 1):  # a stop after each third of the lines, which arrive in no order
        pq.write_table(table.take(list(range(i, table.num_rows, 3))), f"{incoming}/part-{i}.parquet")
        lines = sj.stream_files(spark, incoming)
        authors = sj.author_message_stream(lines, sj.StreamFolders(scratch_dir + "/authors"))
        resends = sj.redelivery_stream(lines, sj.StreamFolders(scratch_dir + "/resends"))
        results = [author_sessions(spark.read.parquet(authors)), sj.read_redeliveries(spark, resends)]
    assert_same_rows(results[0], sf_mid, stream_jobs.AUTHOR_SESSIONS_SQL)
    assert_same_rows(results[1], sf_mid, stream_jobs.RESEND_GROWTH_SQL)


def test_sessions_run_over_midnights(spark):
    # made-up messages: minutes since midnight, a session over two midnights, one of exactly the gap, a repeated id
    minutes = [*range(1430, 4400, 29), 5000, 5030, 5059]
    rows = [(7, m * 60, i) for i, m in enumerate(minutes)] + [(7, 5059 * 60, 0), (7, 5030 * 60, len(minutes) - 2), (8, 0, 1)]
    messages = spark.createDataFrame(rows, "user_id bigint, s bigint, id bigint").selectExpr("user_id", "timestamp_seconds(s) created_at", "id")
    found = author_sessions(messages).selectExpr("user_id", "unix_seconds(started_at) DIV 60", "unix_seconds(ended_at) DIV 60", "messages")
    last = minutes[-4]
    assert sorted(map(tuple, found.collect())) == [(7, 1430, last, len(minutes) - 3), (7, 5000, 5000, 1), (7, 5030, 5059, 3), (8, 0, 0, 1)]


def test_messages_behind_the_limit_are_dropped(spark, scratch_dir):
    # made-up messages, one batch each: the third one moves the limit, which holds from the batch after the next
    def line(i: int, day: str) -> tuple[int, str]:
        return i, json.dumps({"id": i, "createdAt": f"Mar {day}:05:09 PM", "user": {"id": 1}})

    os.makedirs(scratch_dir + "/in")
    for i, day in enumerate(("10, 2026 1", "10, 2026 1", "20, 2026 1", "20, 2026 1", "19, 2026 2", "10, 2026 1")):
        spark.createDataFrame([line(i, day)], "line_id bigint, value string").coalesce(1).write.parquet(f"{scratch_dir}/w{i}")
        part = next(name for name in os.listdir(f"{scratch_dir}/w{i}") if name.endswith(".parquet"))
        os.link(f"{scratch_dir}/w{i}/{part}", f"{scratch_dir}/in/part-{i}.parquet")
        os.utime(f"{scratch_dir}/in/part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    table = sj.messages_per_user_hour_stream(sj.stream_files(spark, scratch_dir + "/in", max_files=1), sj.StreamFolders(scratch_dir + "/job"))
    assert sorted((r.hour.day, r.messages) for r in sj.resolved(spark, table).collect()) == [(10, 2), (19, 1), (20, 2)]
