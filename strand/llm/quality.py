"""Score the quality of texts with boosted trees over statistics of each document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.boosting import BoostedTrees, fit_boosted_trees
from strand.llm.storage import free_name
from strand.session import read_table

#: Kinds of bytes whose shares are features; bytes outside ASCII are a kind of their own.
BYTE_KINDS = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " ",
    "\t\n\r",
    ".,;:'\"-()?",
    "!",
    "|",
    "#$%&*+/<=>@[\\]^_`{}~",
)
_KIND = np.full(256, len(BYTE_KINDS) + 1, np.int64)
_KIND[128:] = len(BYTE_KINDS)
for _number, _chars in enumerate(BYTE_KINDS):
    _KIND[[ord(c) for c in _chars]] = _number


def document_statistics(text: str | None) -> list[float]:
    """Features of a whole text: sizes, shares of kinds of characters, and repetition of words and lines."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=len(BYTE_KINDS) + 2) / max(len(data), 1)
    n, counts = max(len(words), 1), Counter(words)
    top = [count for _, count in counts.most_common(2)] + [0, 0]
    line_counts = Counter(lines)
    return [
        *kinds.tolist(),
        float(np.log1p(len(data))),
        float(np.log1p(len(words))),
        sum(map(len, words)) / n,
        len(counts) / n,
        len(counts) / n**0.5,
        top[0] / n,
        top[1] / n,
        sum(map(eq, words, words[1:])) / n,
        len(words) / len(lines),
        len(line_counts) / len(lines),
        max(map(len, lines)) / max(len(data), 1),
    ]


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees | None:
    """Learn ``labels.quality`` from the texts of about ``max_rows`` labelled documents at most.

    The sample is chosen by a hash of ``doc_id`` and never holds out-of-fold
    documents.  Ids whose labels are null or contradict each other are left
    out.  Returns None where nothing is left.
    """
    usable = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .where(~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most")
    )
    labelled = usable.count()
    if not labelled:
        return None
    share = min(1.0, max_rows / labelled)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [document_statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["quality", "features"]
            )

    # max_rows bounds the broadcast side and what reaches the driver.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = texts.select(F.col("quality").cast("double"), "text").mapInArrow(run, "quality double, features array<double>")
    found = sample.toArrow()
    if not found.num_rows:
        return None
    features = np.array(found.column("features").to_pylist())
    return fit_boosted_trees(features, np.asarray(found.column("quality")))


def with_quality(docs: DataFrame, model: BoostedTrees | None, name: str) -> DataFrame:
    """``docs`` with the chance, in column ``name``, that each text is good.

    Null and empty texts are scored like any other, by their statistics.
    Without a model nothing speaks against a text, and all score 1.
    """
    if model is None:
        return docs.withColumn(name, F.lit(1.0))
    at = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([document_statistics(text.as_py()) for text in batch.column(at)])
            scores = model.probability(rows) if len(rows) else np.empty(0)
            yield batch.append_column(name, pa.array(scores))

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(1.0)).schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold`` after learning from ``labels``."""
    name = free_name(docs, "quality_score")
    return with_quality(docs, fit_quality_model(docs, labels), name).where(F.col(name) >= threshold).drop(name)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a score of 0.7 or more predicts a good one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model, "score").select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
