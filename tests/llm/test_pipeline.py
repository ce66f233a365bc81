"""The corpus pipeline on odd and empty tables."""

from __future__ import annotations

import os
from collections import defaultdict

import corpus_pipeline


def test_stages_on_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, odd_dir).collect()
    places = defaultdict(list)
    for piece in pieces:
        assert piece.length * 4 == len(piece.ids)
        places[piece.sequence_id].append((piece.offset, piece.length))
    for filled in places.values():
        ends = [0]
        for offset, length in sorted(filled):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    assert {piece.doc_id for piece in pieces} <= {row.doc_id for row in docs.select("doc_id").collect()}


def test_stages_on_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
        assert not docs.count()
