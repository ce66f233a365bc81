"""Packing and token files against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strand.llm.packing import best_fit, pack_documents
from strand.llm.token_ids import byte_level_encoder, read_definition, word_encoder

from .conftest import pairs

#: White space of several kinds, and characters that look like it but are not.
WHITE_SPACE_SAMPLES = " \n\t\r\x0b\x0c\x85\xa0\u2003\u3000\x1c\x1f\u200b\ufeff"


def plain_ids(path: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [code.ids for code in tokenizer.encode_batch(texts, add_special_tokens=False)]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_token_once(documents, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = [row.asDict() for row in pack_documents(documents, file).collect()]
    docs = pairs(documents)
    wanted = Counter()
    for (doc_id, _), ids in zip(docs, plain_ids(file, [text or "" for _, text in docs])):
        ids = [*ids, 2]
        start = 0
        for piece in range(-(-len(ids) // 1024)):
            size = (len(ids) % 1024 or 1024) if piece == 0 else 1024
            wanted[doc_id, piece, start, size, crc(ids[start : start + size])] += 1
            start += size
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == wanted
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)

    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    if rows:
        sizes = [r["length"] for r in rows]
        assert len(sequences) <= 1.02 * (max(best_fit(sizes, 1024)) + 1) + 1


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_never_overfills_and_opens_a_bin_only_when_none_has_room(sizes):
    used = Counter()
    for size, bin_ in zip(sizes, best_fit(sizes, 20)):
        used[bin_] += size
    assert all(total <= 20 for total in used.values())
    assert sum(total <= 10 for total in used.values()) <= 1


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(WHITE_SPACE_SAMPLES)), max_size=40)
    | st.lists(st.sampled_from(["<|endoftext|>", "<|startoftext|>", " ", "a", "\n", "Word."])).map("".join))
def test_encoders_give_the_ids_of_the_tokenizers_library(text):
    folder = os.environ["TOKENIZER_DIR"]
    for name, encode in (
        ("byte_bpe_50k.json", lambda d: byte_level_encoder(d).encode(text).tolist()),
        ("word_bpe_49k.json", lambda d: np.frombuffer(next(word_encoder(d).encode([text])), "<u4").tolist()),
    ):
        path = os.path.join(folder, name)
        assert encode(read_definition(path)) == plain_ids(path, [text])[0]


def test_letters_that_only_newer_unicode_versions_know(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    texts = ["A\U0003d000", ":\U0003d000", "é A", "A\U0003d000 é", "plain"]  # made up for the test
    found = [np.frombuffer(ids, "<u4").tolist() for ids in word_encoder(read_definition(path)).encode(texts)]
    assert found == plain_ids(path, texts)


def test_two_million_spaces_are_encoded(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b"
    assert byte_level_encoder(read_definition(path)).encode(text).tolist() == plain_ids(path, [text])[0]
