"""Text sinks: one line per row, and ``(key,value)`` pair lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pair_line(key: Column | str, value: Column | str) -> Column:
    """``(key,value)`` with the value in decimal; nothing is quoted or escaped."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("("), k, F.lit(","), v.cast("string"), F.lit(")"))


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row; fails if ``path`` exists (default mode)."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path)


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key,value)`` lines to a new folder."""
    write_lines(df, pair_line(key, value), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written text folder as column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def parse_pair_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Invert :func:`pair_line` for integer values: ``key``, ``value`` (bigint).

    The value is the digits after the last comma, so keys may themselves
    contain commas and parentheses.
    """
    body = F.expr(f"substring({line}, 2, char_length({line}) - 2)")
    return lines.select(
        F.regexp_extract(body, r"(?s)\A(.*),(-?[0-9]+)\z", 1).alias("key"),
        F.regexp_extract(body, r"(?s)\A(.*),(-?[0-9]+)\z", 2).cast("bigint").alias("value"),
    )
