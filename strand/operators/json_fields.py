"""Find out what JSON documents of unknown schema hold."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Fields(list):
    """The name and value of each member of a JSON object, repeated names included."""


KINDS = {
    Fields: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"
}
#: Characters of paths that a task counts before it hands them on.
MOST_HELD = 20_000_000
#: White space between the parts of a document.
SPACE = re.compile(r"[ \t\r\n]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are only told apart, never converted, so they may have any length.
_DECODER = json.JSONDecoder(
    object_pairs_hook=Fields, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_constant
)


def _values_at_any_depth(text: str) -> Iterator[tuple[str, str]]:
    """Path and kind of every value inside the JSON object ``text``, in order; raises ValueError where it isn't one."""
    around: list[tuple[str, str]] = []  # closing bracket and path of each object or array that is open
    at, path = 0, ""

    def after(place: int) -> int:
        return SPACE.match(text, place).end()

    def scalar(place: int) -> tuple[object, int]:
        try:
            value, end = _DECODER.scan_once(text, place)
        except StopIteration:
            raise ValueError(f"no value at {place}") from None
        return value, after(end)

    def next_value(place: int) -> tuple[int, str]:
        closing, outer = around[-1]
        if closing == "]":
            return place, f"{outer}[]"
        if text[place : place + 1] != '"':
            raise ValueError(f"no name at {place}")
        name, place = scalar(place)
        if text[place : place + 1] != ":":
            raise ValueError(f"no colon at {place}")
        return after(place + 1), f"{outer}.{name}" if len(around) > 1 else name

    while True:
        if (closing := {"{": "}", "[": "]"}.get(text[at : at + 1])) is not None:
            if around:
                yield path, "object" if closing == "}" else "array"
            around.append((closing, path))
            at = after(at + 1)
            if text[at : at + 1] != closing:
                at, path = next_value(at)
                continue
        else:
            value, at = scalar(at)
            yield path, KINDS[type(value)]
        while around and text[at : at + 1] == around[-1][0]:
            around.pop()
            at = after(at + 1)
        if not around:
            break
        if text[at : at + 1] != ",":
            raise ValueError(f"no comma at {at}")
        at, path = next_value(after(at + 1))
    if at < len(text):
        raise ValueError(f"more text at {at}")


def _deep_field_kinds(text: str) -> Iterator[tuple[str, str]]:
    """Each path and kind once, remembered by digests, as the paths of deep nesting are long."""
    seen = set()
    for path, kind in _values_at_any_depth(text):
        digest = hashlib.blake2b(f"{kind} {path}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if digest not in seen:
            seen.add(digest)
            yield path, kind


def field_kinds(line: str | None) -> Iterable[tuple[str, str]]:
    """Every path and kind of value in a line that is one JSON object; none for any other line."""
    text = (line or "").strip(" \t\r\n")
    try:
        document = _DECODER.decode(text) if text.startswith("{") else None
    except ValueError:
        return ()
    except RecursionError:
        try:
            deque(_values_at_any_depth(text), maxlen=0)
        except ValueError:
            return ()
        return _deep_field_kinds(text)
    found: set[tuple[str, str]] = set()
    todo = list(document or ())
    while todo:
        path, value = todo.pop()
        found.add((path, KINDS[type(value)]))
        if type(value) is Fields:
            todo.extend((f"{path}.{name}", inner) for name, inner in value)
        elif type(value) is list:
            todo.extend((f"{path}[]", inner) for inner in value)
    return found


def json_field_profile(lines: DataFrame, text: str = "value") -> DataFrame:
    """``path``, ``kind``, ``documents``: how many documents have such a value at that path.

    A path joins field names with ``.`` and marks the elements of an array with
    ``[]``.  Each task adds up its own documents before the shuffle.
    """

    def batch_of(counts: Counter) -> pa.RecordBatch:
        paths = [path.encode("utf-8", "replace").decode() for path, _ in counts]
        columns = [pa.array(paths, pa.string()), pa.array([kind for _, kind in counts], pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["path", "kind", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = Counter(), 0
        for batch in batches:
            for line in batch.column(0):
                for field in field_kinds(line.as_py()):
                    if field not in counts:
                        held += len(field[0])
                    counts[field] += 1
                    if held > MOST_HELD:
                        yield batch_of(counts)
                        counts, held = Counter(), 0
        yield batch_of(counts)

    counted = lines.select(text).mapInArrow(run, "path string, kind string, documents bigint")
    return counted.groupBy("path", "kind").agg(F.sum("documents").alias("documents"))
