"""Jobs over the ``tweet_lines`` table: JSON documents, SQL, upserts and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.operators import tweets as tw
from strand.operators.graph import pagerank as pr
from strand.operators.json_fields import json_field_profile
from strand.session import new_folder, read_table, saved
from strand.sinks.keyed import KeyedTable
from strand.sources import Parsed
from strand.sources.json import json_scan


def parse_tweets(spark: SparkSession, data_dir: str, store: str | None = None) -> Parsed:
    return json_scan(read_table(spark, data_dir, "tweet_lines"), store=store)


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_tweets(spark, data_dir).good


# DuckDB statements: valid documents with the fields the jobs use, and each
# status id's newest version.
TWEET_CTES = r"""
raw AS (SELECT line_id, value FROM tweet_lines
        WHERE trim(value) <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'),
d AS (
    SELECT line_id,
           TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
           json_extract_string(value, '$.createdAt') AS createdAt,
           json_extract_string(value, '$.text') AS text,
           TRY_CAST(json_extract_string(value, '$.retweetCount') AS BIGINT) AS retweetCount,
           TRY_CAST(json_extract_string(value, '$.inReplyToStatusId') AS BIGINT) AS inReplyToStatusId,
           TRY_CAST(json_extract_string(value, '$.inReplyToUserId') AS BIGINT) AS inReplyToUserId,
           TRY_CAST(json_extract_string(value, '$.user.id') AS BIGINT) AS user_id,
           json_extract_string(value, '$.user.screenName') AS screen_name,
           json_extract_string(value, '$.user.name') AS name,
           TRY_CAST(json_extract_string(value, '$.user.followersCount') AS BIGINT) AS followers_count,
           TRY_CAST(json_extract_string(value, '$.user.statusesCount') AS BIGINT) AS statuses_count,
           json_extract_string(value, '$.user.lang') AS lang,
           CAST(json_extract(value, '$.hashtagEntities') AS VARCHAR[]) AS tags,
           try_strptime(json_extract_string(value, '$.createdAt'), '%b %-d, %Y %-I:%M:%S %p') AS created_at
    FROM raw),
latest AS (SELECT * FROM d WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1)
"""


def json_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status documents with the fixed schema; malformed lines are quarantined."""
    return parse_tweets(spark, data_dir, store="status-lines").good


def json_sql_select(spark: SparkSession, documents: DataFrame, global_view: bool = False) -> DataFrame:
    """Register ``documents`` as view ``tweet`` and ``SELECT id FROM tweet``.

    With ``global_view`` the view is registered for every session and is
    reached as ``global_temp.tweet``.
    """
    if global_view:
        documents.createOrReplaceGlobalTempView("tweet")
        return spark.sql("SELECT id FROM global_temp.tweet")
    documents.createOrReplaceTempView("tweet")
    return spark.sql("SELECT id FROM tweet")


def json_sql_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of every parsed document, selected by SQL from the ``tweet`` view."""
    return json_sql_select(spark, docs(spark, data_dir))


STATUS_IDS_SQL = f"WITH {TWEET_CTES} SELECT id FROM d"


def tweets_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages and first and last message time per author."""
    return tw.tweets_per_user(docs(spark, data_dir))


TWEETS_PER_USER_SQL = f"""
WITH {TWEET_CTES}
SELECT user_id, count(DISTINCT id)::BIGINT AS messages, min(created_at) AS first_at, max(created_at) AS last_at
FROM d WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id
"""


def tweet_latest_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the messages into a table keyed by id that keeps the newest version."""
    table = KeyedTable(new_folder(spark, "tweets-by-id"), key=("id",), order=("line_id",))
    table.merge(tw.latest_status_rows(docs(spark, data_dir)), table.next_batch(spark))
    return table.read(spark)


LATEST_STATUS_SQL = f"""
WITH {TWEET_CTES}
SELECT id, line_id, retweetCount AS retweet_count, user_id, created_at, text FROM latest
"""


def tweets_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages, retweets and replies per UTC day of creation."""
    return tw.tweets_per_day(docs(spark, data_dir))


TWEETS_PER_DAY_SQL = f"""
WITH {TWEET_CTES}
SELECT CAST(created_at AS DATE) AS day, count(*)::BIGINT AS messages,
       sum(coalesce(retweetCount, 0))::BIGINT AS retweets,
       count(*) FILTER (WHERE inReplyToStatusId > 0)::BIGINT AS replies
FROM latest WHERE created_at IS NOT NULL GROUP BY 1
"""


def hashtag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per hashtag."""
    return tw.hashtag_counts(docs(spark, data_dir))


HASHTAG_COUNTS_SQL = f"""
WITH {TWEET_CTES}
SELECT hashtag, count(*)::BIGINT AS messages
FROM (SELECT DISTINCT id, unnest(tags) AS hashtag FROM latest) GROUP BY hashtag
"""


def user_profile_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge authors' profiles into a user table, keeping the newest by message time."""
    table = KeyedTable(new_folder(spark, "user-profiles"), key=("user_id",), order=("as_of", "line_id"))
    table.merge(tw.user_profiles(docs(spark, data_dir)), table.next_batch(spark))
    return table.read(spark).drop("line_id")


USER_PROFILES_SQL = f"""
WITH {TWEET_CTES}
SELECT user_id, screen_name, name, followers_count, statuses_count, lang, created_at AS as_of
FROM d WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, line_id DESC) = 1
"""


def user_reply_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of rank spreading over who replies to whom."""
    links = tw.reply_links(docs(spark, data_dir))
    ranks = pr.pagerank(links, links.select("src"), new_folder(spark, "reply-rank"), rounds=10)
    return ranks.select(F.col("id").alias("user_id"), "rank")


USER_REPLY_RANK_SQL = f"""
WITH RECURSIVE {TWEET_CTES},
l AS (SELECT user_id AS src, inReplyToUserId AS dst FROM latest WHERE user_id IS NOT NULL AND inReplyToUserId > 0),
w AS (SELECT src, dst, count(*) AS m FROM l GROUP BY src, dst),
e AS (SELECT w.src, w.dst, w.m::DOUBLE / n.n AS share FROM w JOIN (SELECT src, sum(m) AS n FROM w GROUP BY src) n USING (src)),
r(round, id, rank) AS (
    SELECT 0, src, 1.0::DOUBLE FROM (SELECT DISTINCT src FROM l)
    UNION ALL
    SELECT r.round + 1, e.dst, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank * e.share)
    FROM r JOIN e ON e.src = r.id WHERE r.round < 10 GROUP BY r.round, e.dst
)
SELECT id AS user_id, rank FROM r WHERE round = 10
"""


def approx_distinct_users_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per UTC day, within 5%."""
    return tw.distinct_users_per_day(docs(spark, data_dir))


DISTINCT_USERS_PER_DAY_SQL = f"""
WITH {TWEET_CTES}
SELECT CAST(created_at AS DATE) AS day, count(DISTINCT user_id)::BIGINT AS users
FROM d WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
"""


def reply_threads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations: each message's first message, its depth below it and the thread's size."""
    known = docs(spark, data_dir).where(F.col("id").isNotNull())
    newest = known.groupBy("id").agg(F.max_by("inReplyToStatusId", "line_id").alias("parent"))
    return tw.reply_threads(saved(newest.select("id", F.nullif("parent", F.lit(-1)).alias("parent")), "reply-parents"))


REPLY_THREADS_SQL = f"""
WITH RECURSIVE {TWEET_CTES},
p AS (SELECT l.id, r.id AS parent FROM latest l LEFT JOIN latest r ON r.id = l.inReplyToStatusId AND r.id <> -1),
t(id, root_id, depth) AS (
    SELECT id, id, 0 FROM p WHERE parent IS NULL
    UNION ALL
    SELECT p.id, t.root_id, t.depth + 1 FROM p JOIN t ON p.parent = t.id
)
SELECT id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS thread_messages FROM t
"""


def json_field_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path of the status lines, the kinds of value it holds and in how many documents."""
    return json_field_profile(read_table(spark, data_dir, "tweet_lines"))
