"""Remove passages that another document has already.

A window is a fixed number of consecutive words.  Every window whose words also
start in a document with a smaller id loses its words.  Windows travel by
super-k-mers: the minimiser of a window is the smallest hash of any three words
in it, neighbouring windows mostly share it, and a run of them goes to the
minimiser's bucket as one packed string.  Equal windows have equal minimisers,
so each bucket can sort its windows and settle them alone.

Each task first settles the windows of its own documents the same way.  Only a
window's first document goes on, so a passage in very many documents reaches
its bucket once from each group of documents and not once from each document.

Three words that are very frequent amid differing words would gather all their
windows in one bucket.  A sample of the text shows such phrases beforehand, and
they make no minimisers.  Windows of nothing else are dealt by their own hash.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.session import read_table

#: Words whose joint hash makes a minimiser.
MINIMISER_WORDS = 3
#: Bytes of text whose windows are settled at a time, and the aim for a bucket's packed strings.
BYTES_AT_ONCE, BUCKET_BYTES = 4_000_000, 8_000_000
#: Bytes of text that are sampled in one piece, and bytes that stand for a full bucket in the sample.
STRETCH, SAMPLED_BYTES = 4_096, 32_000
#: Most phrases that make no minimisers.  Any other holds less than this share of all text.
MOST_PHRASES = 500_000
#: Odd multipliers of the hashes, from the digits of pi.
WORD_FACTOR, WINDOW_FACTOR, MIX_FACTOR = 0x243F6A8885A308D3, 0x13198A2E03707345, 0xA4093822299F31D1
LAST = (1 << 63) - 1
HIGHEST = np.iinfo(np.uint64).max
NO_PHRASES = np.empty(0, np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(MIX_FACTOR)
    return hashes ^ hashes >> np.uint64(29)


def _powers(factor: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(max(n - 1, 0), factor, np.uint64)))


class Windows(NamedTuple):
    """All windows of some texts; each text is words joined by single spaces."""

    data: np.ndarray  # bytes of the texts, each followed by a newline
    first: np.ndarray  # index of each window's first word
    starts: np.ndarray  # where each word starts
    ends: np.ndarray  # where each word ends
    text: np.ndarray  # the text that each window is in
    hashes: np.ndarray
    minimisers: np.ndarray


def _hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, and where each word starts, where it ends and its hash."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts
    place = np.arange(len(data), dtype=np.int32)
    place -= np.repeat(starts.astype(np.int32), lengths + 1)
    terms = _powers(WORD_FACTOR, int(lengths.max()) + 1)[place]
    del place
    terms *= data + np.uint16(1)
    terms[ends] = 0
    return data, starts, ends, _mixed(np.add.reduceat(terms, starts))


def _phrases(words: np.ndarray) -> np.ndarray:
    """Joint hashes of the words that can make a minimiser, by their first word."""
    count = max(len(words) - MINIMISER_WORDS + 1, 0)
    factors = _powers(WINDOW_FACTOR, MINIMISER_WORDS)
    return _mixed(sum(words[k : k + count] * factors[k] for k in range(MINIMISER_WORDS)))


def windows_of(texts: list[bytes], size: int, frequent: np.ndarray = NO_PHRASES) -> Windows:
    """The windows of ``size`` words in ``texts``, none of which is empty; ``frequent`` phrases make no minimisers."""
    data, starts, ends, words = _hashed_words(texts)
    text = np.append(0, np.cumsum(data[ends[:-1]] == 10))
    count = max(len(words) - size + 1, 0)
    first = np.flatnonzero(text[:count] == text[size - 1 :][:count])
    factors = _powers(WINDOW_FACTOR, size + 1)[1:]
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes += words[k : k + count] * factors[k]
    hashes = _mixed(hashes)
    parts = _phrases(words)
    if len(frequent):
        parts[np.isin(parts, frequent)] = HIGHEST
    lowest = np.full(count, HIGHEST, np.uint64)
    for k in range(size - MINIMISER_WORDS + 1):
        np.minimum(lowest, parts[k : k + count], out=lowest)
    np.copyto(lowest, hashes, where=lowest == HIGHEST)
    return Windows(data, first, starts, ends, text[first], hashes[first], lowest[first])


def _same_words(windows: Windows, size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether windows ``a`` and ``b`` have the same bytes, compared in full."""
    starts, ends = windows.starts[windows.first], windows.ends[windows.first + size - 1]
    same = (ends - starts)[a] == (ends - starts)[b]
    for part in np.array_split(np.flatnonzero(same), len(a) // 20_000 + 1):
        if len(part):
            lengths = (ends - starts)[a[part]]
            heads = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(heads, lengths)
            left = windows.data[np.repeat(starts[a[part]], lengths) + place]
            right = windows.data[np.repeat(starts[b[part]], lengths) + place]
            same[part] = np.logical_and.reduceat(left == right, heads)
    return same


def repeated_windows(windows: Windows, size: int, rank: np.ndarray) -> np.ndarray:
    """Which windows also start in a text of smaller ``rank``, given for each window."""
    repeated = np.zeros(len(rank), bool)
    order = np.lexsort((rank, windows.hashes))
    new = np.append(True, windows.hashes[order][1:] != windows.hashes[order][:-1])[: len(order)]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = head != order
    a, b = order[later], head[later]
    same = _same_words(windows, size, a, b)
    repeated[a[same & (rank[a] > rank[b])]] = True
    if not same.all():  # different windows with one hash: settle these by their words
        first: dict[bytes, int] = {}
        clash = np.flatnonzero(np.isin(windows.hashes, windows.hashes[a[~same]]))
        starts, ends = windows.starts[windows.first], windows.ends[windows.first + size - 1]
        words = {i: windows.data[starts[i] : ends[i]].tobytes() for i in clash.tolist()}
        for i, key in words.items():
            first[key] = min(first.get(key, LAST), int(rank[i]))
        for i, key in words.items():
            repeated[i] = rank[i] > first[key]
    return repeated


def _runs(together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of runs, given whether each element goes on from the one before it."""
    first = np.flatnonzero(~together)
    return first, np.append(first[1:], len(together))[: len(first)] - 1


def _covered(key: np.ndarray, tag: np.ndarray, at: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Ranges of words, from ``start`` to before ``stop``, that repeated windows cover."""
    together = np.zeros(len(at), bool)
    together[1:] = (key[1:] == key[:-1]) & (tag[1:] == tag[:-1]) & (at[1:] == at[:-1] + 1)
    first, last = _runs(together)
    return {"key": key[first], "tag": tag[first], "start": at[first], "stop": at[last] + size}


_ROW = "bucket int, key bigint, tag int, start int, stop int, packed binary"
_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("key", pa.int64()), ("tag", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()),
     ("packed", pa.binary())]
)


def _range_rows(ranges: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Rows for settled ranges; they go to any bucket."""
    n = len(ranges["key"])
    columns = {"bucket": np.arange(n) % buckets, **ranges, "packed": pa.nulls(n, pa.binary())}
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name]).cast(f.type) for f in _SCHEMA], schema=_SCHEMA)


def _pack(keys: np.ndarray, tags: np.ndarray, starts: np.ndarray, strings: list[bytes]) -> bytes:
    head = np.array([len(strings)], "<i8").tobytes() + keys.astype("<i8").tobytes()
    head += tags.astype("<i4").tobytes() + starts.astype("<i4").tobytes()
    return zstandard.compress(head + b"\n".join(strings), 6)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    data = zstandard.decompress(packed)
    n = int(np.frombuffer(data, "<i8", 1)[0])
    keys, tags = np.frombuffer(data, "<i8", n, 8), np.frombuffer(data, "<i4", n, 8 + 8 * n)
    return keys, tags, np.frombuffer(data, "<i4", n, 8 + 12 * n), data[8 + 16 * n :].split(b"\n")


def _sample_phrases(size: int, every: int):
    """A function for mapInArrow: phrases in one of ``every`` stretches of text, and the bytes their windows span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = STRETCH * random.Random(TaskContext.get().partitionId()).randrange(every)
        for batch in batches:
            taken = []
            for text in batch.column(0):
                data = text.as_buffer() if text.is_valid else b""
                while ahead < len(data):
                    if words := bytes(data[ahead : ahead + STRETCH]).split():
                        taken.append(b" ".join(words))
                    ahead += STRETCH * every
                ahead -= len(data)
            if taken:
                _, starts, ends, words = _hashed_words(taken)
                phrases = _phrases(words)
                at = np.arange(len(phrases))
                span = ends[np.minimum(at + size, len(ends)) - 1] - starts[np.maximum(at + MINIMISER_WORDS - size, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(span)], ["phrase", "span"])

    return run


def frequent_phrases(docs: DataFrame, size: int, bucket_bytes: int) -> np.ndarray:
    """Hashes of phrases whose windows would fill a bucket alone, as a sample of the text has it.

    The sample only decides how windows are dealt out, not which of them are compared.
    The list goes to every task, so it holds the ``MOST_PHRASES`` most frequent at most.
    """
    every = max(bucket_bytes // SAMPLED_BYTES, 1)
    sample = docs.select("text").mapInArrow(_sample_phrases(size, every), "phrase bigint, span bigint")
    spans = sample.groupBy("phrase").agg(F.sum("span").alias("span")).where(F.col("span") * every >= bucket_bytes)
    spans = spans.orderBy(F.col("span").desc(), "phrase").limit(MOST_PHRASES)
    return np.array([row.phrase for row in spans.collect()], np.int64).view(np.uint64)


def _send_windows(size: int, buckets: int, frequent: np.ndarray):
    """A function for mapInArrow: settle each group of documents, then pack the first windows by bucket."""

    def settled(rows: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        keys, tags = (np.array(column, np.int64) for column in list(zip(*rows))[:2])
        windows = windows_of([text for *_, text in rows], size, frequent)
        if not len(windows.first):
            return
        text_start = np.flatnonzero(np.append(True, windows.data[windows.ends[:-1]] == 10))
        word = windows.first - text_start[windows.text]
        key, tag = keys[windows.text], tags[windows.text]
        repeated = repeated_windows(windows, size, key)
        if repeated.any():
            yield _range_rows(_covered(key[repeated], tag[repeated], word[repeated], size), buckets)

        on = np.flatnonzero(~repeated)
        together = np.zeros(len(on), bool)
        together[1:] = (np.diff(windows.first[on]) == 1) & (np.diff(windows.text[on]) == 0)
        together[1:] &= windows.minimisers[on][1:] == windows.minimisers[on][:-1]
        first, last = (on[end] for end in _runs(together))
        bucket = (windows.minimisers[first] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first, last, bucket = first[order], last[order], bucket[order]
        data = windows.data.tobytes()
        begins = windows.starts[windows.first[first]].tolist()
        ends = windows.ends[windows.first[last] + size - 1].tolist()
        strings = [data[b:e] for b, e in zip(begins, ends)]
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        packed = [
            _pack(key[first[a:b]], tag[first[a:b]], word[first[a:b]], strings[a:b])
            for a, b in zip(cuts, np.append(cuts[1:], len(bucket)))
        ]
        none = pa.nulls(len(cuts), pa.int32())
        columns = [pa.array(bucket[cuts], pa.int32()), none.cast(pa.int64()), none, none, none, pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for key, tag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if words := (text.as_py() or "").encode().split():
                    rows.append((key, tag, b" ".join(words)))
                    held += len(rows[-1][2])
                if held >= BYTES_AT_ONCE:
                    yield from settled(rows)
                    rows, held = [], 0
        if rows:
            yield from settled(rows)

    return run


def _settle_buckets(size: int):
    """A function for mapInArrow: sort the windows of each bucket and return the ranges that repeat."""

    def settled(packed: list[bytes]) -> pa.RecordBatch:
        keys, tags, starts, strings = zip(*map(_unpack, packed))
        keys, tags, starts = map(np.concatenate, (keys, tags, starts))
        windows = windows_of([s for part in strings for s in part], size)
        text_start = np.flatnonzero(np.append(True, windows.data[windows.ends[:-1]] == 10))
        at = starts[windows.text] + windows.first - text_start[windows.text]
        key, tag = keys[windows.text], tags[windows.text]
        repeated = repeated_windows(windows, size, key)
        return _range_rows(_covered(key[repeated], tag[repeated], at[repeated], size), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            ready = batch.filter(batch.column("packed").is_null())
            if ready.num_rows:
                yield ready
            for number, packed in zip(batch.column("bucket").to_pylist(), batch.column("packed")):
                if packed.is_valid:
                    if number != bucket and held:
                        yield settled(held)
                        held = []
                    bucket = number
                    held.append(packed.as_py())
        if held:
            yield settled(held)

    return run


def _keyed(docs: DataFrame) -> list[Column]:
    """An id to compare by, and a tag that tells rows with equal ids but different texts apart."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("key"),
        F.hash("text").alias("tag"),
    ]


def dealt_windows(docs: DataFrame, size: int, bucket_bytes: int) -> DataFrame:
    """Windows packed for their buckets, and the ranges that are settled already."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(max(3 * text_bytes // bucket_bytes, 1), (1 << 31) - 1)
    frequent = frequent_phrases(docs, size, bucket_bytes) if buckets > 1 else NO_PHRASES
    return docs.select(*_keyed(docs), "text").mapInArrow(_send_windows(size, buckets, frequent), _ROW)


def repeated_ranges(docs: DataFrame, size: int = 13, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Ranges of words, ``(key, tag, start, stop)``, that windows repeated from smaller ids cover."""
    sent = dealt_windows(docs, size, bucket_bytes)
    dealt = sent.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(_settle_buckets(size), _ROW).select("key", "tag", "start", "stop")


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs (doc_id, text)`` without the words of windows that a document with a smaller id has too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other
    words joined by single spaces.  Words are split at ASCII white space and
    compared exactly; windows are judged on the texts as they came.  Ids are
    integers.  A null id is larger than any other, and rows with equal ids take
    nothing from each other.  Texts of fewer than ``size`` words stay whole;
    null counts as empty.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words), bool)
                for span in ranges.as_py() or ():
                    gone[span["start"] : span["stop"]] = True
                totals.append(len(words))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [words[i] for i in np.flatnonzero(~gone).tolist()]
                kept.append(b" ".join(words).decode())
            columns = [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    docs = docs.select("doc_id", "text")
    spans = F.collect_list(F.struct("start", "stop")).alias("ranges")
    ranges = repeated_ranges(docs, size).groupBy("key", "tag").agg(spans)
    matched = docs.select("*", *_keyed(docs)).join(ranges, ["key", "tag"], "left")
    key = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {key}, n_words bigint, n_removed bigint, kept string"
    return matched.select("doc_id", "text", "ranges").mapInArrow(run, columns)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 13 words that an earlier one has are gone."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
