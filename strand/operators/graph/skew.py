"""Spreading hot join keys over several tasks.

Loops reuse an edge table that is partitioned once on its join key, so
adaptive execution cannot split a skewed partition of it at run time.  A
key holding more than ``rows_per_task`` rows (a hub page or vertex) is
therefore given ``ceil(rows / rows_per_task)`` buckets: its rows are dealt
to buckets by a hash of another column, and the other side of the join is
copied once per bucket for that key only.  Ordinary keys use bucket 0.

The table of hot keys has at most ``total_rows / rows_per_task`` rows.  Spark
broadcasts it where its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """``key`` and ``buckets`` for every key with more than ``rows_per_task`` rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > rows_per_task).select(
        key, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("buckets")
    )


def salt_rows(df: DataFrame, key: str, spread: str, hot: DataFrame) -> DataFrame:
    """``df`` plus ``_salt``: a bucket of its key, chosen by a hash of ``spread``."""
    joined = df.join(hot, key, "left")
    salt = F.when(
        F.col("buckets").isNull(), F.lit(0)
    ).otherwise(F.pmod(F.xxhash64(F.col(spread)), F.col("buckets")).cast("int"))
    return joined.withColumn(SALT, salt).drop("buckets")


def replicate_rows(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``df`` plus ``_salt``, one copy per bucket for hot keys and bucket 0 otherwise."""
    joined = df.join(hot, key, "left")
    n = F.coalesce(F.col("buckets"), F.lit(1))
    return joined.withColumn(SALT, F.explode(F.sequence(F.lit(0), n - 1))).drop("buckets")
