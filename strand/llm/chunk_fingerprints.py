"""Fingerprint documents by content-defined chunks.

A rolling gear hash cuts a text where its own bytes say so, so an insertion or
a replaced part moves no boundaries beyond it.  Cuts are normalised: short of
the usual size a boundary must meet a harder condition, past it an easier one.
The fingerprint is the set of chunk digests, each weighted by its length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Least, usual and largest size of a chunk in bytes.
LEAST, USUAL, LARGEST = 16, 48, 256
#: A boundary's hash starts with so many zero bits, before and after the usual size.
HARD_BITS, EASY_BITS = 7, 5


@functools.cache
def gear() -> np.ndarray:
    """A fixed random number for each byte."""
    return np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """At each byte, the rolling hash of the 32 bytes that end there.

    The hash shifts left by one bit and adds the next byte's number; sums over
    twice as many bytes are put together from two shorter ones.
    """
    hashes = gear()[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8, 16):
        longer = hashes.copy()
        longer[span:] += hashes[:-span] << np.uint32(span)
        hashes = longer
    return hashes


def chunk_weights(text: str) -> dict[int, int]:
    """Length in bytes of each distinct chunk of ``text``, by digest; repeated chunks add up."""
    data = text.encode()
    hashes = gear_hashes(data)
    easy = np.flatnonzero(hashes < 1 << (32 - EASY_BITS))
    hard = (hashes[easy] < 1 << (32 - HARD_BITS)).tolist()
    ends, start = [], 0
    for end, is_hard in zip((easy + 1).tolist(), hard):
        while end - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if end - start >= (LEAST if is_hard else USUAL):
            ends.append(end)
            start = end
    while len(data) - start > LARGEST:
        start += LARGEST
        ends.append(start)
    if start < len(data):
        ends.append(len(data))
    weights: dict[int, int] = {}
    digest = xxhash.xxh32_intdigest
    for start, end in zip([0, *ends], ends):
        key = digest(data[start:end])
        weights[key] = weights.get(key, 0) + end - start
    return weights


def containment(own: dict[int, int], other: dict[int, int]) -> float:
    """The share of ``own``'s length that ``other`` has too; an empty text is contained in empty ones only."""
    if not own:
        return float(not other)
    return sum(min(own[key], other[key]) for key in own.keys() & other.keys()) / sum(own.values())


def fingerprint_text(weights: dict[int, int]) -> str:
    """The chunk set as ``digest:length`` in hexadecimal, by digest."""
    return " ".join(f"{key:08x}:{weights[key]:x}" for key in sorted(weights))


def compare_texts(docs: DataFrame, others: Sequence[str] = (), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Fingerprint every ``text`` of ``docs`` and measure how much of it other texts of the row contain.

    Returns the columns ``keep``, then ``n_chars``, ``fingerprint`` and, for
    each column name in ``others``, ``<name>_fingerprint`` and ``near_<name>``:
    the share of the text, by length, that the other text has too.  Each row is
    judged alone, so repeated rows give equal results.  A null text is empty; an
    empty text has an empty fingerprint.  Columns not named are ignored.
    """
    texts, keep = ["text", *others], list(keep)
    kept = docs.select(*keep).schema
    made = [("n_chars", "long", pa.int64()), ("fingerprint", "string", pa.string())]
    for name in others:
        made += [(f"{name}_fingerprint", "string", pa.string()), (f"near_{name}", "double", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights_of = functools.lru_cache(maxsize=4)(chunk_weights)  # neighbouring rows often share a text
        for batch in batches:
            rows = []
            for row in zip(*batch.columns[len(keep) :]):
                text, *rest = (value.as_py() or "" for value in row)
                own = weights_of(text)
                found = [len(text), fingerprint_text(own)]
                for other in map(weights_of, rest):
                    found += [fingerprint_text(other), containment(own, other)]
                rows.append(found)
            if rows:
                columns = [pa.array(column, type_) for column, (_, _, type_) in zip(zip(*rows), made)]
                names = keep + [name for name, _, _ in made]
                yield pa.RecordBatch.from_arrays(batch.columns[: len(keep)] + columns, names)

    columns = StructType(list(kept.fields))
    for name, type_, _ in made:
        columns = columns.add(name, type_)
    # Positions tell the columns apart, as a kept column may be named like a text.
    inputs = [F.col(name).alias(f"c{i}") for i, name in enumerate([*keep, *texts])]
    return docs.select(*inputs).mapInArrow(run, columns)
