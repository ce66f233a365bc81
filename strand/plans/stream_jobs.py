"""Streaming jobs run over an input folder until every file present is processed.

Each job streams one table's files from ``data_dir``, runs to the end of
the available input (``availableNow``), and returns the resulting table.
Run folders (output, rejects, checkpoints) are new for every call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.operators.sessions import author_sessions
from strand.session import is_folder, new_folder, table_path
from strand.streaming import jobs as sj


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table's files: its own folder if it is stored as one, else the single file."""
    if is_folder(spark, table_path(data_dir, name)):
        return sj.stream_files(spark, table_path(data_dir, name))
    return sj.stream_files(spark, data_dir, f"{name}.parquet")


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token counts over streamed text lines."""
    t = sj.word_count_stream(_source(spark, data_dir, "text_lines"), sj.StreamFolders(new_folder(spark, "stream-words")))
    return sj.resolved(spark, t).select("word", "count")


def stream_blank_line_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of exactly empty streamed lines."""
    t = sj.blank_line_count_stream(_source(spark, data_dir, "text_lines"), sj.StreamFolders(new_folder(spark, "stream-blank")))
    return sj.read_blank_line_count(spark, t)


def stream_edge_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged undirected edge weights maintained from streamed edge lines."""
    t = sj.edge_merge_stream(_source(spark, data_dir, "edge_lines"), sj.StreamFolders(new_folder(spark, "stream-edges")))
    return sj.resolved(spark, t).select("src", "dst", "weight", "lines")


def stream_kv_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-key sums of streamed key/value pairs."""
    t = sj.kv_totals_stream(_source(spark, data_dir, "kv_pairs"), sj.StreamFolders(new_folder(spark, "stream-kv")))
    return sj.resolved(spark, t).select("key", "total", "pairs")


def stream_tweet_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed status lines stored with the fixed schema."""
    path = sj.tweet_ingest_stream(_source(spark, data_dir, "tweet_lines"), sj.StreamFolders(new_folder(spark, "stream-ingest")))
    return spark.read.parquet(path).select(
        "line_id", "id", "createdAt", "retweetCount", F.col("user.id").alias("user_id"), "text"
    )


def stream_tweet_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of each status id's newest version, merged batch by batch."""
    t = sj.tweet_upsert_stream(_source(spark, data_dir, "tweet_lines"), sj.StreamFolders(new_folder(spark, "stream-upsert")))
    return sj.resolved(spark, t)


def stream_messages_per_user_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per author per hour, dropping messages more than a day late."""
    t = sj.messages_per_user_hour_stream(
        _source(spark, data_dir, "tweet_lines"), sj.StreamFolders(new_folder(spark, "stream-hourly"))
    )
    return sj.resolved(spark, t).select("user_id", "hour", "messages")


def stream_author_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each author's messages that arrive within a day, with gaps of less than half an hour."""
    path = sj.author_message_stream(_source(spark, data_dir, "status_feed"), sj.StreamFolders(new_folder(spark, "stream-authors")))
    return author_sessions(spark.read.parquet(path), minutes=30)


# DuckDB statement: complete documents of the feed with the fields the jobs use.
FEED_SQL = """
SELECT line_id, arrived_at, TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
       TRY_CAST(json_extract_string(value, '$.user.id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract_string(value, '$.retweetCount') AS BIGINT) AS retweets,
       try_strptime(json_extract_string(value, '$.createdAt') || ' +0000', '%b %-d, %Y %-I:%M:%S %p %z') AS created_at
FROM status_feed WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

AUTHOR_SESSIONS_SQL = f"""
WITH m AS (SELECT * FROM ({FEED_SQL}) WHERE id IS NOT NULL AND user_id IS NOT NULL
           AND arrived_at <= created_at + INTERVAL 24 HOURS),
g AS (SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) < INTERVAL 30 MINUTES AS goes_on FROM m),
s AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY created_at) AS number FROM g)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(DISTINCT id)::BIGINT AS messages
FROM s GROUP BY user_id, number
"""


def stream_resend_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of one message at most a day apart, and the retweets gained between them."""
    path = sj.redelivery_stream(_source(spark, data_dir, "status_feed"), sj.StreamFolders(new_folder(spark, "stream-resends")))
    return sj.read_redeliveries(spark, path)


RESEND_GROWTH_SQL = f"""
WITH m AS (SELECT * FROM ({FEED_SQL}) WHERE id IS NOT NULL)
SELECT a.id, a.line_id AS earlier_line_id, b.line_id AS later_line_id, a.arrived_at AS earlier_at, b.arrived_at AS later_at,
       b.retweets - a.retweets AS retweets_gained
FROM m a JOIN m b ON a.id = b.id AND (a.arrived_at, a.line_id) < (b.arrived_at, b.line_id)
                 AND b.arrived_at <= a.arrived_at + INTERVAL 24 HOURS
"""


def _stored_status_sql() -> str:
    from strand.plans.tweet_jobs import TWEET_CTES

    return f"WITH {TWEET_CTES} SELECT line_id, id, createdAt, retweetCount, user_id, text FROM d"


STORED_STATUS_SQL = _stored_status_sql()
