"""Text operators: tokens, word counts, blank lines and per-file metrics.

All of them take a table of lines with at least ``line_id`` and ``value``
(and ``source_file`` where they group by file) and assume one row per line;
apply :func:`strand.sources.text.distinct_lines` first when the input may
hold re-read copies.  Where a per-line number is all that is needed,
:func:`line_facts` computes it before de-duplication, so the shuffle that
removes copies carries a few integers per line instead of its text.

Word counts aggregate in two phases: each task counts its own tokens before
the shuffle, so a very frequent word or a very large file never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from strand.functions.tokens import is_space_only, tokens


def tokenize(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row per token occurrence: ``line_id``, 1-based ``position``, ``word``."""
    return lines.select(
        "line_id", F.posexplode(tokens(text)).alias("pos", "word")
    ).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("position"), "word"
    )


def words(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(tokens(text)).alias("word"))


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word``, ``count``: occurrences of every distinct token."""
    return words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_file(lines: DataFrame, text: str = "value") -> DataFrame:
    """``source_file``, ``word``, ``count`` for every token of every file."""
    return (
        words(lines, text, keep=("source_file",))
        .groupBy("source_file", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: ``rank``, ``word``, ``count``.

    Ties in count go to the smaller word in code-point order (Spark compares
    strings by their UTF-8 bytes, which orders code points the same way).
    The sort is a top-k: each task keeps its best ``n`` rows, so only
    ``n`` rows per task reach the final merge.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "word", "count"
    )


def blank_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Lines equal to the empty string; white space alone is not blank."""
    return lines.where(F.col(text) == "")


def blank_line_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row, ``blank_lines``: the number of exactly empty lines."""
    return lines.agg(F.count_if(F.col(text) == "").alias("blank_lines"))


def blank_line_observer(lines: DataFrame, text: str = "value") -> tuple[DataFrame, Observation]:
    """Attach a blank-line counter to a pass over ``lines``.

    Returns the same rows plus an :class:`Observation` whose ``blank_lines``
    and ``lines`` metrics are filled in by whichever action runs the rows,
    so the count costs no extra read.
    """
    obs = Observation()
    watched = lines.observe(
        obs,
        F.count_if(F.col(text) == "").alias("blank_lines"),
        F.count(F.lit(1)).alias("lines"),
    )
    return watched, obs


def line_facts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Per line: ``blank``, ``space_only``, ``tokens`` and ``chars`` (code points)."""
    value = F.col(text)
    return lines.select(
        "line_id",
        "source_file",
        (value == "").alias("blank"),
        is_space_only(value).alias("space_only"),
        F.size(tokens(value)).alias("tokens"),
        F.char_length(value).alias("chars"),
    )


def line_metrics_per_file(facts: DataFrame) -> DataFrame:
    """Per ``source_file``: line, blank, white-space, token and character counts.

    Takes one row of :func:`line_facts` per line.
    """
    return facts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("space_only").alias("space_lines"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("chars").cast("bigint").alias("chars"),
        F.max("chars").cast("int").alias("max_chars"),
    )


def file_keywords(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that best set each file apart: ``rank``, ``word``, ``count``, ``files``, ``score``.

    Takes stored ``counts`` (``source_file, word, count``), which are read three times.
    A word scores its count times the logarithm of how rare files with it are;
    words that every file has are left out.  Scores that agree in ten
    significant digits are ties and go to the smaller word.  Each task keeps
    its own best ``n`` of a file before the shuffle, so a file of any size is fine.
    """
    all_files = counts.select("source_file").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < all_files)
    score = F.col("count") * F.log(F.lit(float(all_files)) / F.col("files"))
    scored = counts.join(spread, "word").withColumn("score", score)
    power = F.floor(F.log10("score"))
    digits = F.round(F.col("score") * F.pow(F.lit(10.0), 9 - power))
    tied = digits * F.pow(F.lit(10.0), power)
    best = Window.partitionBy("source_file").orderBy(tied.desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("source_file", "rank", "word", "count", "files", "score")
