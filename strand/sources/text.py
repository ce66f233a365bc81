"""Text lines.

A text table holds one row per line read from a file: ``line_id``,
``source_file``, ``line_no`` and ``value``.  When a file is read twice the
same line id appears again with the same content; :func:`distinct_lines`
keeps one copy so every line counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, blank lines kept.

    Columns: ``source_file`` and ``value``.  Files are split across tasks
    by the text source, so a large file is read in parallel.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("source_file"), "value"
    )


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per line id, keeping ``line_id`` and ``columns`` (default: all).

    Copies of a line share every column, so de-duplicating on the selected
    columns is the same as de-duplicating on the line id, and it plans as a
    hash aggregate on the columns themselves.  Select only what the next
    step needs: a per-line number shuffles far less than the line's text.
    """
    cols = list(columns) if columns else [c for c in lines.columns if c != "line_id"]
    return lines.select("line_id", *cols).distinct()


def text_scan(lines: DataFrame) -> DataFrame:
    """Lines exactly as stored, one per line id, blank lines included."""
    return distinct_lines(lines, "source_file", "line_no", "value").select(
        F.col("line_id").cast("bigint"),
        F.col("source_file").cast("string"),
        F.col("line_no").cast("int"),
        F.col("value").cast("string"),
    )
