"""Jobs over the ``csv_lines`` table: integer CSV parsing, increments, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.session import new_folder, read_table
from strand.sinks.text import write_lines
from strand.sources import Parsed
from strand.sources.csv import csv_scan


def parse_csv(spark: SparkSession, data_dir: str, store: str | None = None) -> Parsed:
    return csv_scan(read_table(spark, data_dir, "csv_lines"), store=store)


def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good integer CSV lines as typed cells; rejects go to a quarantine folder."""
    return parse_csv(spark, data_dir, store="csv-lines").good


def csv_bad_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines the integer CSV parser rejects, with reason and first bad cell."""
    return parse_csv(spark, data_dir).rejects


def increment(good: DataFrame) -> DataFrame:
    """``line_id``, ``cells`` plus one as bigint, and their quoted CSV text."""
    plus = good.select("line_id", F.transform("cells", lambda c: c.cast("bigint") + 1).alias("cells"))
    quoted = F.array_join(
        F.transform("cells", lambda c: F.concat(F.lit('"'), c.cast("string"), F.lit('"'))), ","
    )
    return plus.select("line_id", "cells", quoted.alias("csv"))


def csv_increment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one to every cell; good lines are written as quoted CSV, rejects go to a quarantine folder."""
    out = increment(parse_csv(spark, data_dir, store="csv-increment").good)
    write_lines(out, "csv", new_folder(spark, "csv-increment-lines"))
    return out


# DuckDB statements: the same parse, written with a regular-expression cell
# extractor (RE2 has no look-ahead) that walks quoted and plain cells.
CSV_CTES = r"""
b AS (SELECT line_id, file_name, value AS raw, regexp_replace(value, '^' || chr(65279), '') AS body FROM csv_lines),
c AS (
    SELECT line_id, file_name, raw, body,
           list_transform(
               regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN regexp_full_match(x, '"(?s:.*)"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS cells
    FROM b),
t AS (
    SELECT *, list_transform(cells, lambda x: CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS ints
    FROM c),
r AS (
    SELECT *, CASE WHEN body = '' THEN 'empty'
                   WHEN list_position(list_transform(ints, lambda x: x IS NULL), true) IS NOT NULL THEN 'bad_cell' END AS reason
    FROM t)
"""

CSV_GOOD_ROWS_SQL = f"WITH {CSV_CTES} SELECT line_id, file_name, ints AS cells, CAST(len(ints) AS INTEGER) AS width FROM r WHERE reason IS NULL"

CSV_BAD_ROWS_SQL = f"""
WITH {CSV_CTES}
SELECT line_id, file_name, reason,
       CASE WHEN reason = 'bad_cell' THEN CAST(list_position(list_transform(ints, lambda x: x IS NULL), true) AS INTEGER) END AS cell,
       raw
FROM r WHERE reason IS NOT NULL
"""

CSV_INCREMENT_SQL = f"""
WITH {CSV_CTES}
SELECT line_id, list_transform(ints, lambda x: CAST(x AS BIGINT) + 1) AS cells,
       array_to_string(list_transform(ints, lambda x: '"' || CAST(CAST(x AS BIGINT) + 1 AS VARCHAR) || '"'), ',') AS csv
FROM r WHERE reason IS NULL
"""
