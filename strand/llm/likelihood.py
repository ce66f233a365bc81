"""Language-model scores: the chance of a text over all ways to segment its words into subwords.

The subwords are those of an existing SentencePiece vocabulary.  Its byte-pair
merges come with ranks instead of probabilities, so each piece gets the share
it has when the vocabulary's own tokenizer segments the training texts.  A
forward recursion in log space then sums over every segmentation of a word.
No piece crosses a space, so the chance of a text is the product over its
words, and each distinct word is solved once, wherever it occurs.

Words that make up at least one part in ``FREQUENT`` of all training words are
sent to every task; there cannot be more than ``FREQUENT`` of them.  All other
words meet their scores in a join.
"""

from __future__ import annotations

import functools
import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.storage import stored
from strand.session import read_table

FREQUENT = 1_000_000
#: Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 400_000
#: Stands for the end of a text among words; no word holds a space.
END = b" "
WORD_START = "▁"


def text_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with ASCII letters in lower case."""
    return (text or "").encode().lower().split()


def is_held_out(doc_id: Column) -> Column:
    """A fixed seventh of the documents, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` for every word of ``docs (text, held_out)``; ``n`` counts training texts only."""

    def table(trained: Counter, others: set) -> pa.RecordBatch:
        others -= trained.keys()
        words = pa.array([*trained, *others], pa.binary())
        return pa.RecordBatch.from_arrays([words, pa.array([*trained.values(), *repeat(0, len(others))])], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, others = Counter(), set()
        for batch in batches:
            for text, held_out in zip(batch.column(0), batch.column(1).to_pylist()):
                words = text_words(text.as_py())
                words.append(END)
                (others if held_out else trained).update(words)
                if len(trained) + len(others) > WORDS_AT_ONCE:
                    yield table(trained, others)
                    trained, others = Counter(), set()
        yield table(trained, others)

    counted = docs.select("text", "held_out").mapInArrow(run, "word binary, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


@functools.lru_cache(maxsize=1)
def vocabulary(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def count_pieces(words: DataFrame, model: bytes) -> np.ndarray:
    """How often each piece of the vocabulary occurs in the training words ``(word, n)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        counts = np.zeros(pieces.vocab_size(), np.int64)
        for batch in batches:
            texts = [word.decode() for word in batch.column(0).to_pylist()]
            codes = pieces.encode(texts, num_threads=1)
            times = np.repeat(np.asarray(batch.column(1)), [len(code) for code in codes])
            np.add.at(counts, np.fromiter((i for code in codes for i in code), np.int64, len(times)), times)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

    counted = words.where((F.col("n") > 0) & (F.col("word") != F.lit(END))).select("word", "n")
    total = np.zeros(vocabulary(model).vocab_size(), np.int64)
    for piece, n in counted.mapInArrow(run, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n")).collect():
        total[piece] = n  # one row for each piece of the vocabulary at most
    return total


class SubwordLattice:
    """Marginal chances of words under weights for the pieces of a vocabulary."""

    def __init__(self, pieces: sentencepiece.SentencePieceProcessor, log_weights: np.ndarray):
        #: Log weight of each piece; None for strings that only begin one.
        self.known: dict[str, float | None] = {}
        self.bytes = [0.0] * 256
        for i, weight in enumerate(log_weights.tolist()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = weight
            elif not pieces.is_control(i) and not pieces.is_unknown(i):
                for end in range(1, len(piece)):
                    self.known.setdefault(piece[:end], None)
                self.known[piece] = weight

    def log_chance(self, word: str) -> float:
        """The log of the summed chances of all segmentations of a word.

        Characters without a piece of their own are spelled out in bytes.
        """
        text, known, log1p, exp = WORD_START + word, self.known, math.log1p, math.exp
        reached: list[float | None] = [None] * (len(text) + 1)
        reached[0] = 0.0
        for start, char in enumerate(text):
            so_far = reached[start]
            if known.get(char) is None:
                ways = [(start + 1, sum(self.bytes[b] for b in char.encode()))]
            else:
                ways = []
            end = start + 1
            while end <= len(text) and (piece := text[start:end]) in known:
                if (weight := known[piece]) is not None:
                    ways.append((end, weight))
                end += 1
            for end, weight in ways:
                new, old = so_far + weight, reached[end]
                if old is None:
                    reached[end] = new
                elif new > old:
                    reached[end] = new + log1p(exp(old - new))
                else:
                    reached[end] = old + log1p(exp(new - old))
        return reached[-1]


def score_words(words: DataFrame, model: bytes, piece_counts: np.ndarray, texts: int) -> DataFrame:
    """``words (word, n)`` with ``log_chance``, in base 10; the end of a text counts as one more piece."""
    total = math.log10(piece_counts.sum() + texts + len(piece_counts) + 1)
    log_weights = (np.log10(piece_counts + 1) - total) * math.log(10)
    end = math.log10(texts + 1) - total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = SubwordLattice(vocabulary(model), log_weights)
        for batch in batches:
            chances = [
                end if word == END else lattice.log_chance(word.decode()) / math.log(10)
                for word in batch.column(0).to_pylist()
            ]
            yield batch.append_column("log_chance", pa.array(chances, pa.float64()))

    return words.select("word", "n").mapInArrow(run, "word binary, n bigint, log_chance double")


def score_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Score every text of ``docs`` with a model learnt from those that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` and ``score``.  ``base_score`` is the log10 chance under
    word counts with one added to each; ``score`` that under the subword
    lattice.  A null or empty text is its end alone.  A null id is never held
    out, and rows with equal ids are scored one by one.  Other columns are
    ignored.
    """
    model = Path(model_file).read_bytes()
    docs = docs.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"))
    counted = stored(count_words(docs), "word-counts")
    ends = F.sum(F.when(F.col("word") == F.lit(END), F.col("n")))
    total, distinct, texts = (x or 0 for x in counted.agg(F.sum("n"), F.count_if(F.col("n") > 0), ends).first())
    words = stored(score_words(counted, model, count_pieces(counted, model), texts), "word-scores")

    frequent = words.where((F.col("n") * FREQUENT >= total) & (F.col("n") > 0) & (F.length("word") <= 64)).toArrow()
    index = {word: i for i, word in enumerate(frequent.column("word").to_pylist())}
    n = np.append(np.asarray(frequent.column("n")), 0)
    tables = np.log10(n + 1), np.append(np.asarray(frequent.column("log_chance")), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast((index, tables))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, (counts, chances) = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for text in batch.column(1):
                tokens = text_words(text.as_py())
                tokens.append(END)
                at = np.fromiter(map(index.get, tokens, repeat(-1)), np.int64, len(tokens))
                missing = np.flatnonzero(at < 0)
                rare = Counter(map(tokens.__getitem__, missing.tolist()))
                values = (row, len(tokens), len(tokens) - len(missing), float(counts[at].sum()), float(chances[at].sum()))
                for column, value in zip(columns, (*values, list(rare), list(rare.values()))):
                    column.append(value)
                row += 1
            types = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.binary()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *map(pa.array, columns, types)],
                ["doc_id", "held_out", "row", "n_tokens", "known", "base", "chance", "rare", "times"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    columns = (
        f"doc_id {key}, held_out boolean, row bigint, n_tokens bigint, known bigint, base double, chance double,"
        " rare array<binary>, times array<int>"
    )
    rows = stored(docs.mapInArrow(run, columns), "scored-frequent-words")
    rare = rows.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    rest = (
        rare.join(words, "word")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_base"),
            F.sum(F.col("times") * F.col("log_chance")).alias("rare_chance"),
        )
    )
    zero = F.lit(0)
    return rows.drop("rare", "times").join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * math.log10(total + distinct + 1)
        ).alias("base_score"),
        (F.col("chance") + F.coalesce("rare_chance", zero)).alias("score"),
    )


def document_likelihood_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents with the pieces of ``piece_bpe_32k.model``.

    ``tokenizer_dir`` holds that file; it defaults to the environment variable
    ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return score_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
