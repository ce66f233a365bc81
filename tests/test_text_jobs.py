"""Text jobs against their DuckDB statements, plus hand-built fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strand.operators import approx, text
from strand.plans import text_jobs as tj
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (tj.text_scan_job, tj.DISTINCT_LINES_SQL),
    (tj.tokenize_job, tj.TOKEN_POSITIONS_SQL),
    (tj.word_count_job, tj.WORD_COUNTS_SQL),
    (tj.word_count_per_file_job, tj.WORD_COUNTS_PER_FILE_SQL),
    (tj.text_sink_job, tj.PAIR_LINES_SQL),
    (tj.blank_line_filter_job, tj.BLANK_LINES_SQL),
    (tj.blank_line_count_job, tj.BLANK_LINE_COUNT_SQL),
    (tj.blank_line_metric_job, tj.BLANK_LINE_METRIC_SQL),
    (tj.line_metrics_per_file_job, tj.LINE_METRICS_PER_FILE_SQL),
    (tj.approx_frequent_words_job, tj.FREQUENT_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_text_job_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_text_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_top_words_in_order(spark, sf_small):
    assert_same_rows(tj.top_words_job(spark, sf_small), sf_small, tj.TOP_100_WORDS_SQL, ordered=True)


def test_word_count_fixture(spark):
    lines = spark.createDataFrame(
        [(1, "a b a"), (2, ""), (3, " "), (4, "A  b."), (4, "A  b."), (5, "x　y\tz\r")],
        "line_id bigint, value string",
    )
    from strand.sources.text import distinct_lines

    got = dict(text.word_count(distinct_lines(lines)).collect())
    assert got == {"a": 2, "b": 1, "A": 1, "b.": 1, "x　y": 1, "z": 1}
    blank = text.blank_line_count(distinct_lines(lines)).first()["blank_lines"]
    assert blank == 1


def test_approx_distinct_words_within_bound(spark, sf_mid):
    got = tj.approx_distinct_words_job(spark, sf_mid).first()["distinct_words"]
    _, rows = duckdb_rows(sf_mid, f"SELECT count(DISTINCT word) FROM ({tj.WORD_COUNTS_SQL})")
    exact = rows[0][0]
    assert abs(got - exact) <= 0.05 * exact


def test_line_length_quantiles_within_rank_bound(spark, sf_small):
    got = {r["source_file"]: r for r in tj.approx_line_length_quantiles_job(spark, sf_small).collect()}
    _, rows = duckdb_rows(
        sf_small,
        f"SELECT source_file, list_sort(list(length(value))) FROM {tj._LINES} GROUP BY source_file",
    )
    import math

    for f, lengths in rows:
        n = len(lengths)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want_rank = math.ceil(q * n)
            v = got[f][name]
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_blank_count_pushes_its_filter_and_prunes_columns(spark, sf_small):
    plan = tj.blank_line_count_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(value,)" in plan
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    assert "SortAggregate" not in plan


def test_word_counts_of_many_lines_use_more_partitions(spark, sf_small, monkeypatch):
    """What one task counts must not grow with the table."""
    monkeypatch.setattr("strand.session.saved.__defaults__", (0, 50))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        counts = tj.word_count_per_file_job(spark, sf_small)
    finally:
        spark.conf.set(name, before)
    assert len(counts.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(counts, sf_small, tj.WORD_COUNTS_PER_FILE_SQL)
