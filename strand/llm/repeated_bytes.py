"""Remove long byte strings that stand more than once in a corpus.

A string of ``size`` bytes is a window.  Equal windows have the same rarest-looking
part, the gram with the smallest hash, so consecutive windows that share it
form a stretch, and only stretches whose gram occurs again can hold repeated
windows.  Counting grams first leaves the text of all others at home, and equal
stretches are told by a digest, so that their text travels once.

Different stretches of one gram meet in one task.  It sorts their suffixes and
takes, for each, the nearest suffixes before and behind it in that order which
start earlier in the corpus: they have the longest previous factor.  Where that
fills a window, the window is a later copy.

A gram of very many different stretches, such as the edges of a passage that
every document has, would overload its task.  Windows of those are dealt by their
own digests and counted.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.storage import stored
from strand.session import read_table

#: Bytes that are hashed at a time; positions among them must fit in POSITION_BITS.
CHUNK, POSITION_BITS = 1 << 18, 20
#: Different stretches of a gram that one task compares.
STRETCHES_AT_ONCE = 1_000
#: Odd multipliers of the hashes, from the digits of pi.
BASE, MIX = 0x243F6A8885A308D3, 0xA4093822299F31D1
LAST = (1 << 63) - 1
HIGHEST = np.iinfo(np.uint64).max


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(MIX)
    return hashes ^ hashes >> np.uint64(29)


@functools.cache
def _byte_values() -> np.ndarray:
    return _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@functools.lru_cache(maxsize=4)
def _powers(count: int, inverse: bool) -> np.ndarray:
    factor = pow(BASE, -1, 1 << 64) if inverse else BASE
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count - 1, factor, np.uint64)))


class Hashes:
    """Hashes of all substrings of ``data``, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        room = 1 << max(int(len(data)).bit_length(), 18)
        self.back = _powers(room, True)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(room, False)[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def sliding(self, size: int) -> np.ndarray:
        """The hashes of all substrings of ``size`` bytes."""
        count = max(len(self.sums) - size, 0)
        return _mixed((self.sums[size:] - self.sums[:count]) * self.back[:count])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima forwards and backwards within blocks."""
    count = max(len(values) - width + 1, 0)
    blocks = np.append(values, np.full(-len(values) % width, HIGHEST)).reshape(-1, width)
    forwards = np.minimum.accumulate(blocks, 1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backwards[:count], forwards[width - 1 : width - 1 + count])


def stretches_of(parts: list[bytes], size: int) -> dict[str, np.ndarray]:
    """Runs of windows that share their gram: ``part``, ``at``, ``windows``, ``gram``, ``digest``."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    gram_size = max(size // 3, 1)
    ends = np.cumsum([len(part) for part in parts])
    begins = ends - [len(part) for part in parts]
    counts = np.maximum(ends - begins - size + 1, 0)
    hashes = Hashes(data)
    grams = hashes.sliding(gram_size)
    mask = np.uint64((1 << POSITION_BITS) - 1)
    marked = grams & ~mask | np.arange(len(grams), dtype=np.uint64)
    lowest = (_sliding_minimum(marked, size - gram_size + 1) & mask).astype(np.int64)
    part = np.repeat(np.arange(len(parts)), counts)
    window = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    lowest = lowest[window]
    first = np.flatnonzero((np.diff(lowest, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    windows = np.diff(np.append(first, len(window)))
    start = window[first]
    return {
        "part": part[first],
        "at": start - begins[part[first]],
        "windows": windows,
        "gram": grams[lowest[first]].view(np.int64),
        "digest": hashes.of(start, start + windows - 1 + size).view(np.int64),
    }


_STRETCH = "key bigint, tag int, at bigint, windows int, gram bigint, digest bigint"


def _find_stretches(size: int):
    """A function for mapInArrow: the stretches of all texts, long ones taken piece by piece."""

    def found(held: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        keys, tags, offsets = (np.array(c, np.int64) for c in list(zip(*held))[:3])
        s = stretches_of([part for *_, part in held], size)
        part = s["part"]
        columns = [keys[part], tags[part].astype(np.int32), s["at"] + offsets[part], s["windows"].astype(np.int32), s["gram"], s["digest"]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "tag", "at", "windows", "gram", "digest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            for key, tag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                for start in range(0, len(data) - size + 1, CHUNK):
                    held.append((key, tag, start, data[start : start + CHUNK + size - 1]))
                    waiting += len(held[-1][3])
                    if waiting >= CHUNK:
                        yield found(held)
                        held, waiting = [], 0
        if held:
            yield found(held)

    return run


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the position of the nearest smaller one before it, or -1.

    All values between a position and the one it points to are no smaller, so a
    pointer to a value that is too large may go on from where that one points.
    """
    nearest = np.arange(len(values)) - 1
    open_ = np.flatnonzero(nearest >= 0)
    while len(open_):
        open_ = open_[values[nearest[open_]] >= values[open_]]
        nearest[open_] = nearest[nearest[open_]]
        open_ = open_[nearest[open_] >= 0]
    return nearest


def earlier_factors(places: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Whether each suffix shares a whole window with one that starts at a smaller place.

    Suffixes come in sorted order; those of a ``block`` agree in a whole window.
    The nearest earlier-starting suffixes on both sides have the longest factor
    in common with a suffix, so no others need a look.
    """
    before, behind = _nearest_smaller(places), len(places) - 1 - _nearest_smaller(places[::-1])[::-1]
    return ((before >= 0) & (block[before] == block)) | (
        (behind < len(places)) & (block[np.minimum(behind, len(places) - 1)] == block)
    )


def repeated_in_group(rows: list[tuple[int, int, int, bytes]], size: int, keep_first: bool) -> list[tuple[int, int, int, int]]:
    """Ranges ``(key, tag, start, stop)`` that repeated windows of ``rows (key, tag, at, text)`` cover."""
    windows, origin = [], []
    for number, (*_, text) in enumerate(rows):
        windows += [text[i : i + size] for i in range(len(text) - size + 1)]
        origin += [(number, i) for i in range(len(text) - size + 1)]
    order = sorted(range(len(windows)), key=windows.__getitem__)
    block = np.cumsum([0, *(windows[a] != windows[b] for a, b in zip(order, order[1:]))])
    number, inside = np.array(origin, np.int64).T
    places = np.array([row[:3] for row in rows], np.int64)[number]
    places[:, 2] += inside
    _, place = np.unique(places, axis=0, return_inverse=True)
    place = place.ravel()[order]
    copies = earlier_factors(place, block)
    if not keep_first:
        copies |= earlier_factors(-place, block)
    repeated = np.zeros(len(windows), bool)
    repeated[np.array(order)[copies]] = True
    at = np.flatnonzero(repeated)
    cuts = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(number[at], prepend=-1) != 0))
    lasts = np.append(cuts[1:], len(at))[: len(cuts)] - 1
    return [(*places[a, :2].tolist(), int(places[a, 2]), int(places[b, 2]) + size) for a, b in zip(at[cuts], at[lasts])]


_RANGE = "key bigint, tag int, start bigint, stop bigint"


def _settle(size: int, keep_first: bool):
    """A function for mapInArrow over rows sorted by gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None

        def settled() -> Iterator[pa.RecordBatch]:
            if ranges := len(held) > 1 and repeated_in_group(held, size, keep_first):
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ranges), types)], ["key", "tag", "start", "stop"])

        for batch in batches:
            for gram, *row in zip(*(batch.column(name).to_pylist() for name in ("gram", "key", "tag", "at", "text"))):
                if gram != last:
                    yield from settled()
                    held, last = [], gram
                held.append(row)
        yield from settled()

    return run


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted stretch of a document."""
    for batch in batches:
        for key, tag, text, wanted in zip(*(batch.column(i) for i in range(4))):
            data = text.as_buffer().to_pybytes()
            rows = [(w["gram"], w["crowded"], key.as_py(), tag.as_py(), w["at"], data[w["at"] : w["stop"]]) for w in wanted.as_py()]
            types = [pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["gram", "crowded", "key", "tag", "at", "text"])


def _single_windows(size: int):
    """A function for mapInArrow: the digest and place of every window of a stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, key, tag, at, text in zip(*(batch.column(n).to_pylist() for n in ("gram", "key", "tag", "at", "text"))):
                digests = Hashes(np.frombuffer(text, np.uint8)).sliding(size).view(np.int64)
                n = len(digests)
                columns = [np.full(n, gram), digests, np.full(n, key), np.full(n, tag, np.int32), at + np.arange(n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "digest", "key", "tag", "at"])

    return run


def repeated_byte_ranges(docs: DataFrame, size: int, keep_first: bool, stretches_at_once: int = STRETCHES_AT_ONCE) -> DataFrame:
    """Ranges of bytes, ``(key, tag, start, stop)``, that repeated windows of ``docs (key, tag, text)`` cover."""
    found = stored(docs.mapInArrow(_find_stretches(size), _STRETCH), "stretches")
    # stored, so that the join's sides are plain shuffles, of which adaptive execution splits a very frequent gram
    often = stored(found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "repeated-grams")
    again = stored(found.join(often, "gram"), "stretches-of-repeated-grams")
    place, end = F.struct("key", "tag", "at"), F.col("at") + F.col("windows") + (size - 1)
    different = stored(
        again.groupBy("gram", "digest", "windows").agg(F.count(F.lit(1)).alias("places"), F.min(place).alias("first")),
        "different-stretches",
    )

    several = different.where("places > 1").select("gram", "digest", "windows", "first")
    copies = again.join(several, ["gram", "digest", "windows"])
    copies = copies.where(place > F.col("first")) if keep_first else copies
    whole = copies.select("key", "tag", F.col("at").alias("start"), end.alias("stop"))

    crowds = stored(different.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "contested-grams")
    contested = different.join(crowds.select("gram", (F.col("n") > stretches_at_once).alias("crowded")), "gram")
    wanted = contested.select("gram", "crowded", "windows", "first.*").groupBy("key", "tag").agg(
        F.collect_list(F.struct("gram", "crowded", "at", end.alias("stop"))).alias("wanted")  # of one document
    )
    cut = docs.join(wanted, ["key", "tag"]).select("key", "tag", "text", "wanted")
    texts = stored(cut.mapInArrow(_cut_stretches, "gram bigint, crowded boolean, key bigint, tag int, at bigint, text binary"), "stretch-texts")

    dealt = texts.where("NOT crowded").drop("crowded").repartition("gram").sortWithinPartitions("gram")
    settled = dealt.mapInArrow(_settle(size, keep_first), _RANGE)

    single = texts.where("crowded").mapInArrow(_single_windows(size), "gram bigint, digest bigint, key bigint, tag int, at bigint")
    common = single.groupBy("gram", "digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    counted = single.join(common, ["gram", "digest"])
    counted = counted.where(place > F.col("first")) if keep_first else counted
    return whole.unionByName(settled).unionByName(
        counted.select("key", "tag", F.col("at").alias("start"), (F.col("at") + size).alias("stop"))
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the ranges out of every text."""
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, done, spans = [], 0, 0
            for start, stop in sorted((r["start"], r["stop"]) for r in ranges.as_py() or ()):
                if start > done or not spans:
                    kept.append(data[done:start])
                    spans += 1
                done = max(done, stop)
            kept = b"".join([*kept, data[done:]])
            rows.append((len(data), len(data) - len(kept), spans, kept))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(
    docs: DataFrame, size: int = 400, keep_first: bool = True, stretches_at_once: int = STRETCHES_AT_ONCE
) -> DataFrame:
    """``docs (doc_id, text)`` without the bytes of any ``size`` bytes that stand elsewhere too.

    With ``keep_first``, the copy with the smallest id and position stays;
    otherwise all go.  Texts are taken as UTF-8, and strings are judged on the
    texts as they came, overlapping or not, within a document and across them.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the other bytes.  Null counts as empty, texts shorter than ``size``
    stay whole, and a null id is larger than any other.  Rows that repeat both id
    and text are copies of each other, but none is first, so ``keep_first`` keeps
    what only they share.  Other columns are ignored; no rows give no rows.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("key")
    keyed = docs.select("doc_id", key, F.hash("text").alias("tag"), "text")
    ranges = repeated_byte_ranges(keyed.select("key", "tag", "text"), size, keep_first, stretches_at_once)
    ranges = ranges.groupBy("key", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))  # of one document
    matched = keyed.join(ranges, ["key", "tag"], "left").select("doc_id", "text", "ranges")
    key_type = docs.schema["doc_id"].dataType.simpleString()
    return matched.mapInArrow(_remove, f"doc_id {key_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once all strings of 400 bytes that stand twice are gone, every copy of them."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"), size=400, keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
