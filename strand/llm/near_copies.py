"""Find near copies by SimHash fingerprints and Golay-code keys.

Two fingerprints that differ in at most two bits must be found without
comparing all pairs.  A fingerprint has three segments.  If two errors fall
somewhere, some segment has none while the segment after it has at most one.
So each key joins one exact segment with a tolerant code of the next.  The
tolerant code comes from the binary Golay code of length 23: every 23-bit word
lies within three bits of exactly one codeword, so two words that differ in one
bit always have a codeword within four bits of both.  A word gives the indices
of all such codewords, between one and six.  Fingerprints that share a key are
then verified by their true bit distance.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.components import connected_components
from strand.llm.storage import free_name, stored
from strand.session import read_table

#: Generator polynomial of the binary Golay code and its length in bits.
GOLAY_POLYNOMIAL, GOLAY_BITS = 0b101011100011, 23
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints under one key that are compared pair by pair; larger groups meet by flipped bits.
PAIRWISE = 32


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles.

    ASCII letters are lower-cased and words are split at ASCII white space.  A
    bit is set if it is set in over half of the shingles' XXH64 hashes (seed
    42); shingles count as often as they occur.  A text with fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    hashed = xxhash.xxh64_intdigest
    hashes = [hashed(joined[s:e], 42) for s, e in zip(starts, ends[shingle_words - 1 :] or ends[-1:])]
    return _majority(np.array(hashes, "<u8"))


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of ``hashes``."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i : i + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@functools.cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits of a word, and the near codewords of a syndrome.

    The last table gives, for each syndrome, the six flips of up to four bits
    that lead to a codeword; where there is only one, it is repeated.
    """
    single = []
    for bit in range(GOLAY_BITS):
        rest = 1 << bit
        for high in range(GOLAY_BITS - 1, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_POLYNOMIAL << (high - 11)
        single.append(rest)
    spans = [np.zeros(1 << 12, np.int64), np.zeros(1 << 11, np.int64)]
    for span, bits in zip(spans, (single[:12], single[12:])):
        for k, syndrome in enumerate(bits):
            span[1 << k : 2 << k] = span[: 1 << k] ^ syndrome
    flips: list[list[int]] = [[] for _ in range(1 << 11)]
    for errors in range(5):
        for bits in combinations(range(GOLAY_BITS), errors):
            syndrome = functools.reduce(lambda x, bit: x ^ single[bit], bits, 0)
            flips[syndrome].append(sum(1 << bit for bit in bits))
    return spans[0], spans[1], np.array([(f * 6)[:6] if len(f) < 6 else f for f in flips], np.int64)


def golay_indices(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the 12-bit indices of its codewords within four bits, in six columns."""
    low, high, flips = golay_tables()
    return (words[:, None] ^ flips[low[words & 0xFFF] ^ high[words >> 12]]) >> 11


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned 64-bit ``prints``, and the position of the print that each key belongs to."""
    parts = [(prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    keys = []
    for k in range(3):
        exact, tolerant = parts[k], golay_indices(parts[(k + 1) % 3])
        keys.append((np.int64(k) << 36 | exact[:, None] << 12) | tolerant)
    both = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(both.shape, bool)
    new[:, 1:] = both[:, 1:] != both[:, :-1]
    return both[new], np.nonzero(new)[0]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def links_in_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ``prints`` of equal ``keys`` within ``max_bits``; rows are sorted by key.

    Small groups are compared pair by pair.  In a large one, every print also
    stands under each of its one-bit flips: prints within two bits of each
    other meet under a common one, and only those do.  What comes out is one
    link for each print that has a neighbour, not the pairs.
    """
    size = np.diff(np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)))
    large = np.repeat(size > PAIRWISE, size) if max_bits == 2 else np.zeros(len(keys), bool)
    links, step = [], 1
    while step < len(keys):
        near = (keys[step:] == keys[:-step]) & ~large[step:]
        if not near.any():
            break
        at = np.flatnonzero(near)
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        links.append((at, at + step))
        step += 1
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64))
    ends = np.cumsum(size)
    for start, end in zip((ends - size)[size > PAIRWISE], ends[size > PAIRWISE]) if max_bits == 2 else ():
        flipped = (prints[start:end, None] ^ flips).ravel()
        order = np.argsort(flipped, kind="stable")
        same = flipped[order][1:] == flipped[order][:-1]
        links.append((start + order[:-1][same] // 65, start + order[1:][same] // 65))
    if not links:
        return prints[:0], prints[:0]
    root = _roots(len(keys), *map(np.concatenate, zip(*links)))
    linked = root != np.arange(len(keys))
    return prints[linked], prints[root[linked]]


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``prints (fingerprint)`` within ``max_bits`` (at most 2).

    The links join the same fingerprints into components as all close pairs
    would; there are at most as many as keys.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the keys find fingerprints that differ in up to two bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.asarray(batch.column(0)).view(np.uint64)
            keys, of = fingerprint_keys(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[of].view(np.int64))], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(end: int) -> pa.RecordBatch:
            a, b = links_in_groups(keys[:end], prints[:end], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, np.asarray(batch.column(0))])
            prints = np.concatenate([prints, np.asarray(batch.column(1)).view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if whole:
                yield links(whole)
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield links(len(keys))

    keyed = prints.select("fingerprint").mapInArrow(spread, "key bigint, fingerprint bigint")
    dealt = keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
    return dealt.mapInArrow(compare, "a bigint, b bigint")


def with_fingerprints(docs: DataFrame, name: str, shingle_words: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of each text, as a signed 64-bit number, in column ``name``."""
    at = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(at)], np.uint64)
            yield batch.append_column(name, pa.array(prints.view(np.int64)))

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0).cast("long")).schema)


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, group)`` for all of ``rows (fingerprint)``; ``group`` is a fingerprint too."""
    distinct = rows.select("fingerprint").distinct()
    found = connected_components(near_fingerprints(distinct, max_bits))
    group = F.coalesce("component", "fingerprint").alias("group")
    return distinct.join(found, distinct["fingerprint"] == found["node"], "left").select("fingerprint", group)


def label_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """For every row of ``docs``, its fingerprint and the near copies that it belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest ``doc_id`` that can be reached over
    fingerprints differing in at most ``max_bits`` bits.  Null and empty texts
    have fingerprint 0 and link like any other; a null ``doc_id`` is never the
    smallest unless no other is there.  Other columns are ignored.
    """
    rows = with_fingerprints(docs.select("doc_id", "text"), "fingerprint", shingle_words)
    rows = stored(rows.select("doc_id", "fingerprint"), "fingerprints")
    groups = stored(_components(rows, max_bits), "fingerprint-groups")
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    lowest = groups.join(first, "fingerprint").groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(lowest, "group").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near copies: of every component, the row with the smallest ``doc_id``.

    All columns are kept.  Of rows that share the smallest id, one stays; a
    null id gives way to any other.
    """
    print_, row = free_name(docs, "fingerprint"), free_name(docs, "row")
    rows = with_fingerprints(docs, print_, shingle_words).withColumn(row, F.monotonically_increasing_id())
    rows = stored(rows, "fingerprinted-documents")
    slim = rows.select(F.col(print_).alias("fingerprint"), "doc_id", F.col(row).alias("row"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = slim.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    best = _components(slim, max_bits).join(first, "fingerprint").groupBy("group").agg(F.min("first").alias("first"))
    staying = best.select(F.col("first.row").alias(row))
    return rows.join(staying, row, "left_semi").select(*docs.columns)


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints over three-word shingles differ in at most two bits."""
    return label_near_copies(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
