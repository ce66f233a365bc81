"""Find documents with identical texts and keep one of each.

Texts go to owner tasks by their length and a hash of their content.  An owner
inserts the full byte strings into a compressed radix trie, so only identical
texts meet in a terminal node, whatever their hashes do.  Before the shuffle
each task runs the same tries over its own documents, so a text with very many
copies reaches its owner as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.storage import free_name, stored
from strand.session import read_table


class RadixTrie:
    """A compressed trie over byte strings; a node is ``[label, children, value]``."""

    def __init__(self):
        self.root: list = [b"", {}, None]

    def terminal(self, key: bytes) -> list:
        """The node where ``key`` ends, made if it is new."""
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = child = [key[at:], {}, None]
                return child
            label = child[0]
            if not key.startswith(label, at):
                shared = _shared_length(label, key, at)
                upper = [label[:shared], {label[shared]: child}, None]
                child[0] = label[shared:]
                node[1][key[at]] = child = upper
                label = upper[0]
            node, at = child, at + len(label)
        return node


def _shared_length(label: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``label`` agree with ``key`` from ``at``, found by halving."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def _combine(rows: pa.Table, id_column: int, text_column: int, copies: str, largest: bool) -> pa.Table:
    """One row per distinct text of ``rows``: that of the preferred id, with all copies counted."""
    trie, terminals = RadixTrie(), []
    ids = rows.column(id_column).to_pylist()
    counts = rows.column(copies).to_pylist()
    texts = rows.column(text_column).cast(pa.large_binary())
    for row, (text, doc_id, count) in enumerate(zip(texts, ids, counts)):
        node = trie.terminal(text.as_py() or b"")
        if node[2] is None:
            node[2] = [row, 0]
            terminals.append(node[2])
        best = ids[node[2][0]]
        if doc_id is not None and (best is None or (doc_id > best if largest else doc_id < best)):
            node[2][0] = row
        node[2][1] += count
    kept = rows.take([row for row, _ in terminals])
    at = kept.schema.get_field_index(copies)
    return kept.set_column(at, kept.schema.field(at), pa.array([n for _, n in terminals], pa.int64()))


def drop_exact_copies(docs: DataFrame, keep: str = "largest", copies: str = "copies") -> DataFrame:
    """One whole row of ``docs`` for every distinct text, with the number of its copies.

    Texts are equal when their bytes are; null counts as empty.  The row with
    the ``keep`` ("largest" or "smallest") ``doc_id`` stays; a null id gives
    way to any other, and of rows that share the preferred id one stays.  All
    columns of ``docs`` are kept; a column named like ``copies`` makes that
    name longer by underscores.
    """
    copies, size, digest = free_name(docs, copies), free_name(docs, "text_bytes"), free_name(docs, "text_hash")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns(
        {copies: F.lit(1).cast("long"), size: F.octet_length(text), digest: F.xxhash64(text)}
    )
    lower = [c.lower() for c in keyed.columns]
    places = dict(id_column=lower.index("doc_id"), text_column=lower.index("text"), copies=copies)
    largest = {"largest": True, "smallest": False}[keep]

    def in_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _combine(pa.Table.from_batches([batch]), largest=largest, **places).to_batches()

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by length and hash: finished subtrees leave, the last one waits for more."""
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if waiting is not None:
                rows = pa.concat_tables([waiting, rows.cast(waiting.schema)])
            rows = _combine(rows, largest=largest, **places)
            last = rows.num_rows - 1
            again = pc.and_(
                pc.equal(rows.column(size), rows.column(size)[last]),
                pc.equal(rows.column(digest), rows.column(digest)[last]),
            )
            waiting = rows.filter(again)
            yield from rows.filter(pc.invert(again)).to_batches()
        if waiting is not None:
            yield from waiting.to_batches()

    once = keyed.mapInArrow(in_each_batch, keyed.schema)
    owned = once.repartition(size, digest).sortWithinPartitions(size, digest)
    return owned.mapInArrow(in_order, keyed.schema).drop(size, digest)


def label_exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """For every row of ``docs``, which document of its text stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Exactly one row of each text has ``kept`` set, also where
    whole rows repeat.  See :func:`drop_exact_copies` for nulls and ties.
    """
    docs = docs.select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    rows = stored(docs.select("doc_id", digest, F.monotonically_increasing_id().alias("row")), "text-digests")
    staying = drop_exact_copies(docs, keep).select(digest, F.col("doc_id").alias("keep_id"), "copies")
    first = rows.groupBy("text_sha256", F.col("doc_id").alias("keep_id")).agg(F.min("row").alias("kept_row"))
    groups = staying.alias("s").join(
        first.alias("f"),
        (F.col("s.text_sha256") == F.col("f.text_sha256")) & F.col("s.keep_id").eqNullSafe(F.col("f.keep_id")),
    )
    groups = groups.select("s.text_sha256", "s.keep_id", F.col("copies").alias("group_size"), "kept_row")
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("kept_row")).alias("kept"), "text_sha256"
    )


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the copy of its text that stays: the one with the largest id."""
    return label_exact_copies(read_table(spark, data_dir, "documents"), keep="largest")
