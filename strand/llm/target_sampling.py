"""Draw the documents that look most like a target corpus, with some chance for all.

Words are hashed into a fixed number of buckets.  A bucket's gain says how much
more frequent it is in the target than in the documents, and a document's weight
is the mean gain of its words.  Gumbel noise from a hash of the id turns the
highest scores into a draw without replacement by those weights.

The lowest drawn score is found by selection instead of a sort: the medians of
parts of the table, weighted by their sizes, have a median that a quarter of all
remaining rows lies on each side of, so every round discards at least a quarter.
Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.storage import stored
from strand.session import read_table

#: A-Z become a-z, and every other ASCII character but digits and letters parts words.
SEPARATED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Different features that a task remembers.
KEPT_FEATURES = 400_000
#: Rows of one part whose median is taken, and rows that are few enough to sort at once.
ROWS_PER_MEDIAN, ROWS_AT_ONCE = 1_000_000, 100_000
LAST = (1 << 63) - 1


def features_of(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """The number of words of ``text``, and all runs of 1 to ``longest`` of them."""
    words = (text or "").encode().translate(SEPARATED).split()
    runs = [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), words + runs if runs else words


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``texts (text)`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = np.zeros(buckets, np.int64), Counter()

        def fold() -> None:
            at = np.fromiter((zlib.crc32(feature) % buckets for feature in seen), np.int64, len(seen))
            np.add.at(totals, at, np.fromiter(seen.values(), np.int64, len(seen)))
            seen.clear()

        for batch in batches:
            for text in batch.column(0):
                seen.update(features_of(text.as_py(), longest)[1])
                if len(seen) > KEPT_FEATURES:
                    fold()
        fold()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, totals = counted.toArrow(), np.zeros(buckets, np.int64)  # one row a bucket at most
    totals[np.asarray(found.column("bucket"))] = np.asarray(found.column("n"))
    return totals


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> list[int]:
    """Thousandths of the logarithm of each bucket's share in the target over its share in all documents."""
    more = len(all_counts)
    everything, target = float(all_counts.sum() + more), float(target_counts.sum() + more)
    pairs = zip(all_counts.tolist(), target_counts.tolist())
    return [math.floor(1000 * math.log((t + 1) * everything / ((s + 1) * target))) for s, t in pairs]


def gumbel_noise(doc_id: object, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _score(gains: list[int], longest: int, seed: int):
    """A function for mapInArrow that scores documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_of: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, features = features_of(text.as_py(), longest)
                new = set(features).difference(gain_of)
                if len(gain_of) + len(new) > KEPT_FEATURES:
                    gain_of.clear()
                    new = set(features)
                gain_of.update((feature, gains[zlib.crc32(feature) % len(gains)]) for feature in new)
                weight = sum(map(gain_of.__getitem__, features)) // len(features) if features else 0
                rows.append((words, len(features), weight, weight + gumbel_noise(doc_id, seed)))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4
            names = ["doc_id", "n_words", "n_features", "weight", "score"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return run


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The median of each part of ``(score, key)``, best rows first, and the part's size."""

    def median(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        score, key = (np.concatenate([np.asarray(p.column(i)) for p in parts]) for i in (0, 1))
        middle = np.lexsort((key, -score))[len(score) // 2]
        values = [score[middle], key[middle], len(score)]
        return pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in values], ["score", "key", "n"])

    parts, rows = [], 0
    for batch in batches:
        parts.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_PER_MEDIAN:
            yield median(parts)
            parts, rows = [], 0
    if rows:
        yield median(parts)


def _not_after(score: int, key: int) -> Column:
    """Whether a row comes before ``(score, key)`` or at it, higher scores and then smaller keys first."""
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("key") <= key))


def cutoff(scores: DataFrame, wanted: int, rows_at_once: int = ROWS_AT_ONCE) -> tuple[int, int]:
    """The row of ``scores (score, key)`` that ``wanted`` rows, from 1 to all, come before or at."""
    count = scores.count()
    while count > rows_at_once:
        medians = sorted(scores.mapInArrow(_medians, "score bigint, key bigint, n bigint").collect(), key=lambda m: (-m.score, m.key))
        half = np.searchsorted(np.cumsum([m.n for m in medians]), count / 2)
        middle = medians[half]
        upper = _not_after(middle.score, middle.key)
        before = scores.where(upper).count()
        if before == count and before >= wanted:  # the pivot is the last row; ties may stand for all others
            strictly = upper & ~((F.col("score") == middle.score) & (F.col("key") == middle.key))
            before = scores.where(strictly).count()
            if before < wanted:
                return middle.score, middle.key
            upper = strictly
        if before >= wanted:
            scores, count = scores.where(upper), before
        else:
            scores, count, wanted = scores.where(~upper), count - before, wanted - before
        scores = stored(scores, "remaining-scores")
    rest = scores.toArrow()
    score, key = np.asarray(rest.column("score")), np.asarray(rest.column("key"))
    last = np.lexsort((key, -score))[wanted - 1]
    return int(score[last]), int(key[last])


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in ``order``, which no single task sorts."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(dealt.withColumn("place", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    ahead = np.cumsum([0, *(row["count"] for row in sizes)]).tolist()
    offsets = rows.sparkSession.createDataFrame([(row.part, n) for row, n in zip(sizes, ahead)], "part bigint, ahead bigint")
    inside = F.col("place").bitwiseAND((1 << 33) - 1)
    # one offset for each sorted part
    joined = placed.withColumn("part", part).join(F.broadcast(offsets), "part")
    return joined.withColumn("rank", F.col("ahead") + inside + 1).drop("part", "place", "ahead")


def draw_toward_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to ``target (text)``.

    Returns a row for each of ``docs (doc_id, text)``: ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank``, which numbers the drawn
    ones from the highest score, then the smallest id, and is null for others.
    A null or empty text has no features and weight 0.  A null id comes after
    all others.  Rows that repeat an id are drawn or left one by one.  Other
    columns are ignored, and an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    key_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {key_type}, n_words bigint, n_features bigint, weight bigint, score bigint"
    scored = stored(docs.select("doc_id", "text").mapInArrow(_score(gains, longest, seed), columns), "target-scores")
    scored = scored.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)))
    result = ["doc_id", "n_features", "weight", "score"]
    eligible = scored.where(F.col("n_words") >= min_words)
    wanted = percent * eligible.count() // 100
    if not wanted:
        return scored.select(*result, F.lit(None).cast("bigint").alias("rank"))
    inside = (F.col("n_words") >= min_words) & _not_after(*cutoff(eligible.select("score", "key"), wanted))
    winners = ranked(scored.where(inside), F.col("score").desc(), F.col("key").asc())
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))  # rows equal to the last one may be too many
    return winners.select(*result, rank.alias("rank")).unionByName(
        scored.where(~inside).select(*result, F.lit(None).cast("bigint").alias("rank"))
    )


def target_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents of 20 words or more that a draw toward the benchmark texts takes."""
    return draw_toward_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
