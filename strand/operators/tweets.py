"""Status-message operators: versions, authors, days, hashtags and replies.

Inputs are documents from :func:`strand.sources.json.json_scan`.  A status
id may arrive more than once (a re-send with newer counts); the version
with the largest ``line_id`` is the newest.  Times are ``createdAt`` read
as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.functions.times import parse_created_at, utc_day
from strand.session import saved
from strand.sinks.keyed import latest_per_key


def with_times(docs: DataFrame) -> DataFrame:
    """Documents plus ``created_at`` (timestamp, NULL if unparsable) and ``user_id``."""
    return docs.withColumn("created_at", parse_created_at(F.col("createdAt"))).withColumn(
        "user_id", F.col("user.id")
    )


def latest_versions(docs: DataFrame, cols: list[str]) -> DataFrame:
    """One row per non-null status ``id``: the ``cols`` of its newest version."""
    keep = docs.where(F.col("id").isNotNull()).select("id", "line_id", *[c for c in cols if c not in ("id", "line_id")])
    return latest_per_key(keep, ["id"], ["line_id"])


def tweets_per_user(docs: DataFrame) -> DataFrame:
    """Per author: distinct status ids and the first and last creation times."""
    t = with_times(docs).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    return t.groupBy("user_id").agg(
        F.count_distinct("id").alias("messages"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def latest_status_rows(docs: DataFrame) -> DataFrame:
    """``id``, ``line_id``, ``retweet_count``, ``user_id``, ``created_at``, ``text``
    of every status id's newest version."""
    t = with_times(docs).select(
        "id", "line_id", F.col("retweetCount").alias("retweet_count"), "user_id", "created_at", "text"
    )
    return latest_versions(t, t.columns)


def tweets_per_day(docs: DataFrame) -> DataFrame:
    """Per UTC day of creation: messages, their retweets and replies."""
    t = latest_versions(
        with_times(docs), ["created_at", "retweetCount", "inReplyToStatusId"]
    ).where(F.col("created_at").isNotNull())
    return t.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.col("retweetCount"), F.lit(0))).cast("bigint").alias("retweets"),
        F.count_if(F.col("inReplyToStatusId") > 0).alias("replies"),
    )


def hashtag_counts(docs: DataFrame) -> DataFrame:
    """Per hashtag (as stored): the number of distinct status ids using it."""
    t = latest_versions(docs, ["hashtagEntities"])
    tags = t.select("id", F.explode(F.array_distinct("hashtagEntities")).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("messages"))


def user_profiles(docs: DataFrame) -> DataFrame:
    """Each author's profile from their latest message (ties to the larger line id)."""
    t = with_times(docs).where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("user.screenName").alias("screen_name"),
        F.col("user.name").alias("name"),
        F.col("user.followersCount").alias("followers_count"),
        F.col("user.statusesCount").alias("statuses_count"),
        F.col("user.lang").alias("lang"),
        F.col("created_at").alias("as_of"),
        "line_id",
    )
    return t


def reply_links(docs: DataFrame) -> DataFrame:
    """``src`` (author) to ``dst`` (replied-to user), one row per newest message."""
    t = latest_versions(with_times(docs), ["user_id", "inReplyToUserId"])
    return t.where(F.col("user_id").isNotNull() & (F.col("inReplyToUserId") > 0)).select(
        F.col("user_id").alias("src"), F.col("inReplyToUserId").alias("dst")
    )


def distinct_users_per_day(docs: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per UTC day: an estimate of the distinct authors from a sketch of ``2**log_buckets`` buckets.

    Days with few authors are exact but for hash collisions.
    """
    t = with_times(docs).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    return t.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).cast("bigint").alias("users")
    )


def reply_threads(messages: DataFrame) -> DataFrame:
    """The thread of every message: ``id``, ``root_id``, ``depth``, ``thread_messages``.

    Takes ``messages (id, parent)`` with one row per id.  A parent that is not
    among the ids counts as none.  In every round each message that has not
    reached its root jumps to where its ancestor points, which doubles the way
    it has gone; so the rounds grow with the logarithm of the deepest thread.
    When a round reaches no further root, only circles of replies are left, and
    those have no rows.
    """
    known = messages.select(F.col("id").alias("up"))
    first = messages.select("id", F.col("parent").alias("up")).join(known.withColumn("known", F.lit(True)), "up", "left")
    at_root = F.col("known").isNull()
    state = first.select(
        "id",
        F.when(at_root, F.col("id")).otherwise(F.col("up")).alias("up"),
        F.when(at_root, 0).otherwise(1).cast("bigint").alias("depth"),
        at_root.alias("at_root"),
    )
    before = None
    while True:
        state = saved(state, "reply-threads")
        open_ = state.where(~F.col("at_root"))
        left = open_.count()
        if left in (0, before):
            break
        before = left
        above = state.select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("at_root").alias("ends")
        )
        moved = open_.join(above, "up").select(
            "id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("at_root")
        )
        state = state.where("at_root").unionByName(moved)
    found = state.where("at_root").select("id", F.col("up").alias("root_id"), F.col("depth").cast("int").alias("depth"))
    sizes = found.groupBy("root_id").agg(F.count(F.lit(1)).alias("thread_messages"))
    return found.join(sizes, "root_id").select("id", "root_id", "depth", "thread_messages")
