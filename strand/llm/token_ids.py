"""Token ids of whole texts as little-endian unsigned 32-bit integers.

Both encoders treat strings of special tokens inside a text as ordinary text
and add no special tokens.  A tokenizer's definition travels with the tasks as
text, so executors need no copy of its file.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

#: How byte-level vocabularies split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What word vocabularies encode apart, for lower-case ASCII texts and for all others.
ASCII_PARTS = re.compile(r"[a-z]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^ \t-\ra-z0-9]+")
PARTS = regex.compile(r"\p{L}+|\p{N}|'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[^\p{White_Space}\p{L}\p{N}]+")
#: Parts that a worker process remembers, and the longest of them.
KEPT_PARTS, KEPT_LENGTH = 600_000, 64
#: Characters of text split at a time.
CHARS_AT_ONCE = 1_000_000


def read_definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def _bytes_of_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelEncoder:
    """An encoder for a byte-level BPE definition whose ids follow the order of its merges.

    It gives the ids of the definition's own library at several times the speed.
    That library takes over where the fast one's pattern search gives up, as on
    a million spaces in a row.
    """

    def __init__(self, definition: str):
        symbols, self.definition = _bytes_of_symbols(), definition
        ranks = {bytes(symbols[c] for c in token): i for token, i in json.loads(definition)["model"]["vocab"].items()}
        self.fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")
        except ValueError:
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4")


@functools.lru_cache(maxsize=2)
def byte_level_encoder(definition: str) -> ByteLevelEncoder:
    """One encoder per worker process and definition."""
    return ByteLevelEncoder(definition)


@functools.lru_cache(maxsize=1)
def _letters_of_one_library() -> frozenset[str]:
    """Characters that either ``regex`` or the tokenizers library takes for letters or digits, as their Unicode versions differ."""
    every, found = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)])), set()
    for kind in (r"\p{L}+", r"\p{N}+"):
        theirs = Split(Regex(kind), "removed", invert=True).pre_tokenize_str(every)
        found ^= set("".join(regex.findall(kind, every))) ^ set("".join(run for run, _ in theirs))
    return frozenset(found)


class WordEncoder:
    """An encoder for tokenizers that lower-case, drop white space and part letters, digits and other characters.

    Such a tokenizer gives a part the same ids wherever it stands, so the parts
    that a worker process has met before are looked up instead of encoded again.
    New ones are encoded together; the token that ends each is marked as such.
    """

    def __init__(self, definition: str):
        self.plain = Tokenizer.from_str(definition)
        self.plain.encode_special_tokens = True
        model = json.loads(definition)["model"]
        self.is_last = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.is_last[[i for token, i in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, parts: list[str]) -> None:
        ids = self._ids(" ".join(parts))
        ends = (4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()
        self.known.update(zip(parts, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        split = []
        for text in texts:
            if text.isascii():
                split.append(ASCII_PARTS.findall(text.lower()))
            else:  # where characters have yet to be composed, a part's end is not certain
                split.append(PARTS.findall(text) if unicodedata.is_normalized("NFC", text) else None)
        parts = set().union(*filter(None, split))
        new = list(parts.difference(self.known))
        unsure = {part for part in new if not part.isascii() and not _letters_of_one_library().isdisjoint(part)}
        if unsure:
            split = [None if found is None or not unsure.isdisjoint(found) else found for found in split]
            parts -= unsure
            new = list(parts.difference(self.known))
        if len(self.known) + len(new) > KEPT_PARTS:
            self.known.clear()
            new = list(parts)
        self._learn(new)
        for text, found in zip(texts, split):
            yield self._ids(text).tobytes() if found is None else b"".join(map(self.known.__getitem__, found))
        for part in new:
            if len(part) > KEPT_LENGTH:
                del self.known[part]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of every text in order; a null text has none."""
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= CHARS_AT_ONCE:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, so that known words last across tasks."""
    return WordEncoder(definition)
