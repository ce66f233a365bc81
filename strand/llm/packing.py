"""Pack tokenised documents into training sequences of a fixed size.

Hierarchical best fit: every task packs the pieces of its own documents and
closes the sequences that are nearly full.  The others, each taken as one item
from then on, are dealt to fewer tasks and packed again, level by level, until
one task's share holds them all or merging saves next to nothing.  Token ids
are written once, where they arise; only the sizes of open sequences take part
in the later levels.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.storage import stored
from strand.llm.token_ids import byte_level_encoder, read_definition
from strand.session import read_table

#: Token ids that a task holds before it packs them.
TOKENS_AT_ONCE = 8_000_000
#: Open sequences that one task packs in a later level.
ITEMS_PER_TASK = 100_000


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, placing items from the largest into the fullest bin with room.

    ``room[r]`` lists the bins with ``r`` free places and bit ``r`` of ``some``
    tells whether there are any, so the tightest bin is found in one step.
    """
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some, bins, placed = 0, 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        if fitting := some >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            bin_ = room[free].pop()
            if not room[free]:
                some ^= 1 << free
        else:
            free, bin_, bins = capacity, bins, bins + 1
        placed[i] = bin_
        if left := free - size:
            room[left].append(bin_)
            some |= 1 << left
    return placed


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: all are full but the first."""
    first = length % capacity or min(length, capacity)
    start, size = 0, first
    while start < length:
        yield start, size
        start, size = start + size, capacity


def _pack_pieces(definition: str, end_id: int, capacity: int, slack: int, schema: pa.Schema):
    """A function for mapInArrow that encodes, cuts and packs the documents of one task."""
    end = np.array([end_id], "<u4").tobytes()

    def packed(pieces: list[tuple], first_bin: int) -> pa.RecordBatch:
        bins = best_fit([p[3] for p in pieces], capacity)
        used = np.bincount(bins, [p[3] for p in pieces]).astype(int).tolist()
        filled, rows = [0] * len(used), []
        for bin_, piece in zip(bins, pieces):
            rows.append((first_bin + bin_, used[bin_], capacity - used[bin_] > slack, filled[bin_], *piece))
            filled[bin_] += piece[3]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(definition)
        next_bin, held, pieces = TaskContext.get().partitionId() << 33, 0, []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "").tobytes() + end
                for number, (start, size) in enumerate(cut(len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + size)]
                    pieces.append((doc_id, number, start, size, zlib.crc32(part), part))
                held += len(ids) // 4
                if held >= TOKENS_AT_ONCE:
                    yield packed(pieces, next_bin)
                    next_bin, held, pieces = next_bin + len(pieces), 0, []
        if pieces:
            yield packed(pieces, next_bin)

    return run


def _merge_bins(capacity: int):
    """A function for mapInArrow that packs open bins, each a list of members, as single items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sizes, schema = [], [], None
        for batch in batches:
            schema = batch.schema
            members += batch.column("members").to_pylist()
            sizes += batch.column("used").to_pylist()
        merged: dict[int, list] = {}
        for item, bin_ in enumerate(best_fit(sizes, capacity)):
            into = merged.setdefault(bin_, [[], 0])
            into[0] += [{"bin": m["bin"], "base": m["base"] + into[1]} for m in members[item]]
            into[1] += sizes[item]
        if merged:
            yield pa.RecordBatch.from_pydict(dict(zip(("members", "used"), zip(*merged.values()))), schema)

    return run


def merge_open_bins(bins: DataFrame, capacity: int, slack: int) -> DataFrame:
    """Combine part-filled bins ``(bin, used)``; returns ``(bin, sequence_id, base)`` for each.

    ``base`` is where the content of the old bin starts in its new sequence.
    """
    items = bins.select(
        F.array(F.struct(F.col("bin"), F.lit(0).cast("int").alias("base"))).alias("members"), F.col("used").cast("int")
    )
    done, count, level = [], bins.count(), 0
    while True:
        tasks = -(-count // ITEMS_PER_TASK) or 1
        dealt = items.repartition(tasks, F.xxhash64(F.col("members")[0]["bin"], F.lit(level)))
        merged = stored(dealt.mapInArrow(_merge_bins(capacity), dealt.schema), "merged-bins")
        still_open = F.col("used") < capacity - slack
        left = merged.where(still_open).count()
        if tasks == 1 or left > 0.99 * count:
            done.append(merged)
            break
        done.append(merged.where(~still_open))
        items, count, level = merged.where(still_open), left, level + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(F.col("members")[0]["bin"].alias("sequence_id"), F.inline("members"))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, slack: int = 8
) -> DataFrame:
    """Tokenise ``docs`` and pack them into as few sequences of ``capacity`` ids as best fit finds.

    Each text is encoded whole by a byte-level BPE file and followed by
    ``end_id``.  Only documents longer than a sequence are cut; their first
    piece may be shorter, the others are full.  Sequences with at most
    ``slack`` free places are not merged further.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    of its document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), their ``ids_crc32``, ``sequence_id`` and ``offset`` in that
    sequence.  A null or empty text gives one piece that holds ``end_id``
    alone; rows with equal or null ``doc_id`` are packed like any others; no
    rows give no rows.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    key_type = docs.schema["doc_id"].dataType.simpleString()
    columns = (
        f"bin bigint, used int, open boolean, place int, doc_id {key_type}, piece int, start bigint,"
        " length bigint, ids_crc32 bigint, ids binary"
    )
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(columns))
    run = _pack_pieces(read_definition(tokenizer_file), end_id, capacity, slack, schema)
    pieces = stored(docs.mapInArrow(run, columns), "packed-pieces")

    open_bins = pieces.where(F.col("open") & (F.col("place") == 0)).select("bin", "used")
    moved = merge_open_bins(open_bins, capacity, slack)
    result = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id"]
    closed = pieces.where(~F.col("open")).withColumnsRenamed({"bin": "sequence_id", "place": "offset"})
    merged = pieces.where("open").join(moved, "bin").withColumn("offset", F.col("place") + F.col("base"))
    return closed.select(*result, F.col("offset").cast("long")).unionByName(
        merged.select(*result, F.col("offset").cast("long"))
    )


def packed_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 token ids.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
