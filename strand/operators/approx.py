"""Approximate summaries with stated error bounds.

Each one is a mergeable sketch computed partially in every task, so the
shuffle carries one small sketch per task and group instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strand.operators.text import word_count, words


def distinct_estimate(col: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the distinct values of ``col``.

    ``rsd`` is the relative standard deviation; 0.01 keeps the error within
    5% with overwhelming probability.
    """
    return F.approx_count_distinct(col, rsd=rsd)


def approx_distinct_words(lines: DataFrame, text: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row, ``distinct_words``: estimated number of distinct tokens.

    Copies of a line cannot change a distinct count, so no de-duplication
    shuffle is needed before the sketch.
    """
    return words(lines, text).agg(distinct_estimate("word", rsd).cast("bigint").alias("distinct_words"))


def frequent_words(counts: DataFrame, total_tokens: int, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all tokens: ``word``, ``count``.

    ``counts`` are exact word counts (a two-phase aggregate) and
    ``total_tokens`` the exact token total, so the threshold is exact.
    """
    return counts.where(F.col("count") >= F.lit(share * total_tokens)).select("word", "count")


def line_length_quantiles(
    lengths: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    names: tuple[str, ...] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of ``chars`` per ``source_file``.

    ``percentile_approx`` returns actual lengths whose rank is within
    ``1/accuracy`` of the requested rank.  Its summaries merge across tasks,
    so a file with a large share of all lines is still spread over many.
    """
    q = F.percentile_approx(F.col("chars"), list(quantiles), accuracy)
    agg = lengths.groupBy("source_file").agg(q.alias("q"))
    return agg.select(
        "source_file", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )
