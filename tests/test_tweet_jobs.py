"""Status-message jobs against DuckDB's own JSON reader."""

from __future__ import annotations

import pytest

from strand.plans import tweet_jobs as tj
from strand.sinks.keyed import KeyedTable
from strand.sources.json import json_scan
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (tj.json_sql_select_job, tj.STATUS_IDS_SQL),
    (tj.tweets_per_user_job, tj.TWEETS_PER_USER_SQL),
    (tj.tweet_latest_by_id_job, tj.LATEST_STATUS_SQL),
    (tj.tweets_per_day_job, tj.TWEETS_PER_DAY_SQL),
    (tj.hashtag_counts_job, tj.HASHTAG_COUNTS_SQL),
    (tj.user_profile_upsert_job, tj.USER_PROFILES_SQL),
    (tj.user_reply_rank_job, tj.USER_REPLY_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tweet_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_distinct_users_within_bound(spark, sf_mid):
    got = {r.day: r.users for r in tj.approx_distinct_users_per_day_job(spark, sf_mid).collect()}
    _, want = duckdb_rows(sf_mid, tj.DISTINCT_USERS_PER_DAY_SQL)
    assert set(got) == {w[0] for w in want}
    for day, exact in want:
        assert abs(got[day] - exact) <= 0.05 * exact


def test_big_ids_keep_digits_and_bad_lines_are_rejected(spark):
    # made-up status lines: a 19-digit id, trailing junk, truncation, an array, blank
    lines = ['{"id":1500000000000000011,"user":{"id":7}}', '{"id":2} x', '{"id":3,', "[1]", "  ", "{}"]
    p = json_scan(spark.createDataFrame(list(enumerate(lines, 1)), "line_id bigint, value string"))
    good = {r.line_id: r.id for r in p.good.collect()}
    assert good == {1: 1500000000000000011, 6: None}
    assert {r.line_id: r.reason for r in p.rejects.collect()} == {2: "malformed", 3: "malformed", 4: "malformed", 5: "empty"}


def test_keyed_table_merges_in_any_batches(spark, scratch_dir):
    rows = [(1, 10, "a"), (1, 30, "c"), (2, 5, "x"), (1, 20, "b"), (2, 1, "w")]
    def df(rs):
        return spark.createDataFrame(rs, "id bigint, line_id bigint, v string")

    whole = KeyedTable(scratch_dir + "/one", ("id",), ("line_id",))
    whole.merge(df(rows), 0)
    parts = KeyedTable(scratch_dir + "/many", ("id",), ("line_id",))
    for i, r in enumerate(rows):
        parts.merge(df([r]), i)
    assert not parts.merge(df([rows[0]]), 0)
    a = sorted(tuple(r) for r in whole.read(spark).collect())
    b = sorted(tuple(r) for r in parts.read(spark).collect())
    assert a == b == [(1, 30, "c"), (2, 5, "x")]


def test_keyed_table_compacts_to_a_base(spark, scratch_dir):
    def df(rs):
        return spark.createDataFrame(rs, "id bigint, line_id bigint, v string")

    t = KeyedTable(scratch_dir + "/t", ("id",), ("line_id",), compact_every=3)
    rows = [(i % 3, i, f"v{i}") for i in range(8)]
    for i, r in enumerate(rows):
        t.merge(df([r]), i)
    assert t.base(spark)[0] >= 3
    assert len(t.live_folders(spark)) <= 5
    assert t.batches(spark) == list(range(8))
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [(0, 6, "v6"), (1, 7, "v7"), (2, 5, "v5")]


def test_ids_through_a_global_view(spark, odd_dir):
    documents = tj.docs(spark, odd_dir)
    local = sorted(r.id or 0 for r in tj.json_sql_select(spark, documents).collect())
    shared = sorted(r.id or 0 for r in tj.json_sql_select(spark, documents, global_view=True).collect())
    assert local == shared and len(local) == documents.count()
    assert spark.newSession().sql("SELECT count(*) FROM global_temp.tweet").first()[0] == len(local)
