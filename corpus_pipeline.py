"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a table.  ``run``
writes every stage's result as Parquet in the session's shared work folder and
reads it back as the next one's ``docs``, so a stage that fails can start again
from what its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strand.llm.exact_copies import drop_exact_copies
from strand.llm.mixing import mix_sources
from strand.llm.near_copies import drop_near_copies
from strand.llm.packing import pack_documents
from strand.llm.quality import keep_good_documents
from strand.llm.storage import stored
from strand.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the table ``labels``."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"), threshold=0.7)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text: that with the largest id."""
    return drop_exact_copies(docs, keep="largest").select(*docs.columns)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that each source's share follows the square root of its size."""
    return mix_sources(docs, flatten=0.5)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 1024 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=1024)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("mixing sources to target weights", mixed_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
