"""Jobs over the ``kv_pairs`` table: keyed sums, ranges and sequence files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.functions.numbers import fits_int32
from strand.session import new_folder, read_table
from strand.sinks.sequencefile import read_sequence_file, write_sequence_file
from strand.sinks.text import write_lines

SUFFIX = "-ok"


def sum_by_key(pairs: DataFrame) -> DataFrame:
    """``key``, ``total`` (exact, decimal(38,0)) and ``pairs`` per distinct key.

    Keys are compared exactly.  The sum is two-phase, so a key holding a
    large share of all rows is summed inside every task before the shuffle.
    """
    return pairs.groupBy("key").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
        F.count(F.lit(1)).alias("pairs"),
    )


def value_suffix(pairs: DataFrame, suffix: str = SUFFIX) -> DataFrame:
    """``key`` and ``tagged``: the value in plain decimal followed by ``suffix``."""
    return pairs.select("key", F.concat(F.col("value").cast("string"), F.lit(suffix)).alias("tagged"))


def out_of_range(pairs: DataFrame) -> DataFrame:
    """Distinct pairs whose value does not fit 32 bits, with their occurrences."""
    return pairs.where(~fits_int32(F.col("value"))).groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def sum_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-key sums of all pairs."""
    return sum_by_key(read_table(spark, data_dir, "kv_pairs"))


SUM_BY_KEY_SQL = "SELECT key, sum(value)::DECIMAL(38,0) AS total, count(*)::BIGINT AS pairs FROM kv_pairs GROUP BY key"


def value_suffix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair's value rendered as text with the suffix appended."""
    return value_suffix(read_table(spark, data_dir, "kv_pairs"))


VALUE_SUFFIX_SQL = f"SELECT key, CAST(value AS VARCHAR) || '{SUFFIX}' AS tagged FROM kv_pairs"


def kv_out_of_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose value cannot be stored as a 32-bit integer."""
    return out_of_range(read_table(spark, data_dir, "kv_pairs"))


KV_OUT_OF_RANGE_SQL = """
SELECT key, value, count(*)::BIGINT AS occurrences FROM kv_pairs
WHERE value < -2147483648 OR value > 2147483647 GROUP BY key, value
"""

IN_RANGE_PAIRS_SQL = "SELECT key, CAST(value AS INTEGER) AS value FROM kv_pairs WHERE value BETWEEN -2147483648 AND 2147483647"


def _stored(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    path = new_folder(spark, "pairs-seq")
    rejects = write_sequence_file(read_table(spark, data_dir, "kv_pairs"), path)
    rejects.groupBy("key", "value").agg(F.count(F.lit(1)).alias("occurrences")).write.parquet(
        path + "-rejects"
    )
    return path, read_sequence_file(spark, path)


def sequencefile_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs written as a sequence file (out-of-range values reported) and read back."""
    return _stored(spark, data_dir)[1]


def sequencefile_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sequence file of the in-range pairs read into a typed key/value table."""
    return _stored(spark, data_dir)[1]


def sequencefile_roundtrip_job(spark: SparkSession, data_dir: str, suffix: str = SUFFIX) -> DataFrame:
    """Store pairs as a sequence file, read them back, suffix the values and
    write ``(key,valueS)`` lines to a new folder."""
    _, back = _stored(spark, data_dir)
    lines = back.select(
        F.concat(F.lit("("), "key", F.lit(","), F.col("value").cast("string"), F.lit(suffix), F.lit(")")).alias("line")
    )
    write_lines(lines, "line", new_folder(spark, "pairs-suffixed"))
    return lines


SUFFIXED_PAIR_LINES_SQL = f"""
SELECT '(' || key || ',' || CAST(value AS VARCHAR) || '{SUFFIX})' AS line FROM kv_pairs
WHERE value BETWEEN -2147483648 AND 2147483647
"""
