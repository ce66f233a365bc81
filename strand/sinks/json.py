"""JSON-lines sink: one compact JSON object per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_json_lines(df: DataFrame, json: Column | str, path: str) -> None:
    """Write a column of JSON object text as a new JSON-lines folder."""
    col = F.col(json) if isinstance(json, str) else json
    df.select(col.alias("value")).write.mode("errorifexists").text(path)
