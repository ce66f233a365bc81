"""Parsers from raw input lines to typed tables.

Every parser that can reject input returns a :class:`Parsed` pair: the good
rows and the rejected ones with their line id, raw text and reason, so bad
input is quarantined instead of failing or vanishing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.session import new_folder


#: Columns that tell input lines apart; parsers carry along those that the input has.
IDENTITY = ("line_id", "file_name", "source_file", "line_no", "arrived_at")


def identity(lines: DataFrame) -> list[str]:
    """The identity columns of ``lines``; plain text files may have none."""
    return [name for name in IDENTITY if name in lines.columns]


@dataclass(frozen=True)
class Parsed:
    """Good rows and quarantined rows of one parse."""

    good: DataFrame
    rejects: DataFrame


def good_and_rejected(tagged: DataFrame, store: str | None) -> tuple[DataFrame, DataFrame]:
    """Parsed lines without and with a ``reason`` to reject them.

    With ``store``, a name, both are first written in one pass over the input,
    each to a part of its own in a new work folder, and read from there.  The
    part of the rejected lines stays as their quarantine.
    """
    if not store:
        return tagged.where(F.col("reason").isNull()), tagged.where(F.col("reason").isNotNull())
    spark, path = tagged.sparkSession, new_folder(tagged.sparkSession, store)
    parted = tagged.withColumn("rejected", F.col("reason").isNotNull())
    parted.write.partitionBy("rejected").parquet(path)
    table = spark.read.schema(parted.schema).parquet(path)
    return table.where("NOT rejected"), table.where("rejected")
