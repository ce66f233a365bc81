"""Headerless, quote-aware CSV lines of integers, possibly ragged.

A leading byte-order mark (U+FEFF) is removed.  Cells are split at commas
outside double quotes; a quoted cell loses its quotes and ``""`` inside it
becomes ``"``.  A line is good when it is non-empty and every cell is an
optional ``-`` followed by ASCII digits within the signed 32-bit range, so
spaces, decimals, exponents, hex and non-ASCII digits are all bad.

Rows may differ in width, so cells are an array column rather than a fixed
schema: Spark's own CSV reader would cut ragged rows to the first row's
width and skip blank lines.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strand.functions.numbers import signed_int32
from strand.sources import Parsed, good_and_rejected, identity


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "\\A\ufeff", "")


def _unquote(cell: Column) -> Column:
    """A cell wrapped in double quotes loses them, and ``""`` becomes ``"``."""
    size = F.length(cell)
    inner = F.substring(cell, F.lit(2), size - 2)
    return F.when(
        (size > 1) & cell.startswith('"') & cell.endswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def csv_cells(text: Column) -> Column:
    """Array of the unquoted cells of one CSV record.

    Between double quotes, every second piece lies inside them.  In the others
    commas become newlines, which a line cannot hold, and those part the cells.
    """
    pieces = F.transform(
        F.split(text, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece)
    )
    return F.transform(F.split(F.array_join(pieces, '"'), "\n", -1), _unquote)


def csv_scan(lines: DataFrame, text: str = "value", store: str | None = None) -> Parsed:
    """Good lines as ``cells array<int>, width`` after the identity columns of ``lines``.

    Rejects are ``reason, cell, raw`` after them, with reason
    ``empty`` (nothing left after the byte-order mark) or ``bad_cell``, and
    ``cell`` the 1-based index of the first bad cell.  ``store`` names a folder
    that takes both from one pass over ``lines``.
    """
    body, own = strip_bom(F.col(text)), identity(lines)
    staged = lines.select(
        *own, F.col(text).alias("raw"), body.alias("body")
    ).withColumn("ints", F.transform(csv_cells(F.col("body")), signed_int32))
    first_bad = F.array_position(F.transform("ints", lambda x: x.isNull()), True).cast("int")
    staged = staged.withColumn(
        "reason",
        F.when(F.col("body") == "", F.lit("empty")).when(first_bad > 0, F.lit("bad_cell")),
    ).withColumn("cell", F.when(F.col("reason") == "bad_cell", first_bad))
    bad = F.col("reason").isNotNull()
    tagged = staged.select(
        *own, "reason", "cell", F.when(bad, F.col("raw")).alias("raw"), F.when(~bad, F.col("ints")).alias("cells")
    )
    good, rejects = good_and_rejected(tagged, store)
    width = F.size("cells").cast("int").alias("width")
    return Parsed(good=good.select(*own, "cells", width), rejects=rejects.select(*own, "reason", "cell", "raw"))
