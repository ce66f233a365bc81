"""CSV with every field quoted.

Spark's CSV writer quotes a null field too when ``quoteAll`` is set, so a
null could not be told from an empty string.  The record text is therefore
built as a column expression: every non-null field is wrapped in double
quotes with inner quotes doubled, a null field is written as nothing, and
fields are joined by one comma.  A value holding a newline stays inside its
quotes, so the folder still parses as CSV with ``multiLine``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quote_all_field(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def quote_all_record(*cols: str) -> Column:
    """The CSV record of ``cols`` with every non-null field quoted."""
    return F.concat_ws(",", *[quote_all_field(F.col(c)) for c in cols])


def write_quoted_csv(df: DataFrame, cols: list[str], path: str) -> None:
    """Write a headerless, fully quoted CSV folder; fails if ``path`` exists."""
    df.select(quote_all_record(*cols).alias("value")).write.mode("errorifexists").text(path)


def read_csv_records(spark: SparkSession, path: str, fields: int) -> DataFrame:
    """The records of a written CSV folder as column ``line``: their text as it stands there, without terminators.

    A record may hold newlines inside its quotes, so the CSV reader finds its
    end.  That reader keeps the text of records whose fields are too few, so
    one more field is declared than the ``fields`` that each record has.
    """
    schema = ", ".join(f"field_{i} string" for i in range(fields + 1)) + ", line string"
    records = spark.read.csv(path, schema=schema, columnNameOfCorruptRecord="line", multiLine=True, escape='"', lineSep="\n")
    return records.where(F.col(f"field_{fields}").isNull()).select("line")
