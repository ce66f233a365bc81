"""Jobs over the ``text_lines`` table: scans, tokens, counts and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strand.functions.tokens import tokens
from strand.operators import approx, text
from strand.operators.phrases import build_phrase_index, find_phrases
from strand.session import new_folder, read_table, saved
from strand.sinks.text import parse_pair_lines, read_lines, write_lines, write_pairs
from strand.sources.json import json_scan
from strand.sources.text import distinct_lines, text_scan

# DuckDB text shared by the statements below: one row per line id, and the
# whitespace tokens of a line (RE2's \s lacks VT, so the class is explicit).
_LINES = "(SELECT DISTINCT line_id, source_file, line_no, value FROM text_lines)"
_TOKENS = r"list_filter(string_split_regex(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return distinct_lines(_raw(spark, data_dir), *(columns or ("value",)))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(text.line_facts(_raw(spark, data_dir)), "source_file", "blank", "space_only", "tokens", "chars")


def text_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line once, blank lines and white space kept."""
    return text_scan(read_table(spark, data_dir, "text_lines"))


DISTINCT_LINES_SQL = f"SELECT * FROM {_LINES}"


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    return text.tokenize(_lines(spark, data_dir))


TOKEN_POSITIONS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT line_id, {_TOKENS} AS t FROM {_LINES})
"""


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies, written as ``(word,count)`` lines and read back.

    The counts are computed once: the result returned is parsed from the
    folder just written, so collecting it does not rerun the aggregation.
    """
    counts = text.word_count(_lines(spark, data_dir))
    out = new_folder(spark, "word-count")
    write_pairs(counts, "word", "count", out)
    parsed = parse_pair_lines(read_lines(spark, out))
    return parsed.select(F.col("key").alias("word"), F.col("value").alias("count"))


WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM {_LINES})
GROUP BY word
"""


def word_count_per_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's vocabulary with frequencies."""
    counts = text.word_count_per_file(_lines(spark, data_dir, "source_file", "value"))
    return saved(counts, "file-word-counts", rows=_raw(spark, data_dir).count())


WORD_COUNTS_PER_FILE_SQL = f"""
SELECT source_file, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT source_file, unnest({_TOKENS}) AS word FROM {_LINES})
GROUP BY source_file, word
"""


def top_words_job(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens, ties to the smaller word."""
    return text.top_words(text.word_count(_lines(spark, data_dir)), n)


TOP_100_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL})
ORDER BY count DESC, word ASC
LIMIT 100
"""


def text_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as ``(word,count)`` lines to a new folder, read back."""
    counts = text.word_count(_lines(spark, data_dir))
    out = new_folder(spark, "pairs")
    write_pairs(counts, "word", "count", out)
    return read_lines(spark, out)


PAIR_LINES_SQL = f"SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM ({WORD_COUNTS_SQL})"


def blank_line_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are exactly empty, with their file and line number."""
    blank = text.blank_lines(_raw(spark, data_dir))
    return distinct_lines(blank, "source_file", "line_no")


BLANK_LINES_SQL = f"SELECT line_id, source_file, line_no FROM {_LINES} WHERE value = ''"


def blank_line_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of exactly empty lines."""
    blank = distinct_lines(text.blank_lines(_raw(spark, data_dir)), "value")
    return blank.agg(F.count(F.lit(1)).alias("blank_lines"))


BLANK_LINE_COUNT_SQL = f"SELECT CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS blank_lines FROM {_LINES}"


def blank_line_metric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every line to a new text folder, counting blank lines in that write."""
    watched, obs = text.blank_line_observer(_lines(spark, data_dir))
    write_lines(watched, "value", new_folder(spark, "lines-copy"))
    metrics = obs.get
    return spark.createDataFrame(
        [(int(metrics["blank_lines"]), int(metrics["lines"]))],
        "blank_lines bigint, lines_written bigint",
    )


BLANK_LINE_METRIC_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS blank_lines,
       CAST(count(*) AS BIGINT) AS lines_written
FROM {_LINES}
"""


def line_metrics_per_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, blank and white-space lines, tokens, characters, longest line."""
    return text.line_metrics_per_file(_facts(spark, data_dir))


LINE_METRICS_PER_FILE_SQL = rf"""
SELECT source_file,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '[ \t\n\x0B\f\r]+')) AS BIGINT) AS space_lines,
       CAST(sum(len({_TOKENS})) AS BIGINT) AS tokens,
       CAST(sum(length(value)) AS BIGINT) AS chars,
       CAST(max(length(value)) AS INTEGER) AS max_chars
FROM {_LINES}
GROUP BY source_file
"""


def approx_distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens, within 5%."""
    return approx.approx_distinct_words(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that make up at least 0.5% of all tokens, with their counts."""
    total = _facts(spark, data_dir).agg(F.sum("tokens")).first()[0] or 0
    return approx.frequent_words(text.word_count(_lines(spark, data_dir)), total, share=0.005)


FREQUENT_WORDS_SQL = f"""
WITH c AS ({WORD_COUNTS_SQL})
SELECT word, count FROM c WHERE count >= 0.005 * (SELECT sum(count) FROM c)
"""


def approx_line_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line length per file."""
    lengths = distinct_lines(_raw(spark, data_dir).select("line_id", "source_file", F.char_length("value").alias("chars")), "source_file", "chars")
    return approx.line_length_quantiles(lengths)


def file_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best set each source file apart from all the others."""
    return text.file_keywords(word_count_per_file_job(spark, data_dir), n=10)


FILE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNTS_PER_FILE_SQL}),
s AS (SELECT source_file, word, count, count(*) OVER (PARTITION BY word) AS files,
             (SELECT count(DISTINCT source_file) FROM c) AS n FROM c),
r AS (SELECT *, count * ln(n / files) AS score FROM s WHERE files < n)
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY printf('%.9e', score)::DOUBLE DESC, word)::INTEGER AS rank,
       word, count, files, score
FROM r QUALIFY rank <= 10
"""


def phrase_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where the text of a delivered status message stands in the text lines, found through a saved index."""
    index = build_phrase_index(text_scan(read_table(spark, data_dir, "text_lines")), new_folder(spark, "phrase-index"))
    schema = StructType([StructField("text", StringType())])
    messages = json_scan(read_table(spark, data_dir, "status_feed"), schema=schema).good.where("text IS NOT NULL")
    return find_phrases(spark, index, messages.select(tokens("text").alias("words")))
