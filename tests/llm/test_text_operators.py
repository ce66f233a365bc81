"""Quality, personal data, likelihood, chunk fingerprints and mixing."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strand.llm.boosting import fit_boosted_trees
from strand.llm.chunk_fingerprints import chunk_weights, compare_texts, containment, gear, gear_hashes
from strand.llm.likelihood import WORD_START, SubwordLattice, score_documents
from strand.llm.mixing import mix_sources
from strand.llm.personal_data import find_personal_data, passes_mod97, personal_spans
from strand.llm.quality import fit_quality_model, keep_good_documents, quality_scores_job, with_quality

from .conftest import pairs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4_000, 5))
    target = ((rows[:, 0] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    model = fit_boosted_trees(rows[:3_000], target[:3_000])
    assert ((model.probability(rows[3_000:]) > 0.5) == target[3_000:]).mean() > 0.97


def test_quality_scores_are_right_on_held_out_labels(spark, sf_mid):
    scores = quality_scores_job(spark, sf_mid).toPandas()
    assert (scores.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in scores.doc_id]).all()
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).toPandas()
    both = scores[scores.held_out].merge(labels, on="doc_id")
    good, bad = (both.score[both.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.9
    assert (both.predicted == both.quality).mean() > 0.9


def test_quality_of_odd_rows(spark, documents):
    labels = spark.createDataFrame([(4, 1), (6, 0), (7, 0), (7, 1), (None, 1), (8, None)], "doc_id long, quality int")
    scored = with_quality(documents, fit_quality_model(documents, labels), "chance")
    assert scored.columns == [*documents.columns, "chance"]
    assert scored.count() == documents.count()
    assert scored.where("chance between 0 and 1").count() == documents.count()
    assert keep_good_documents(documents, labels.limit(0)).count() == documents.count()


def plain_spans(text: str) -> list[tuple]:
    """Spans of the four settled kinds by their plain patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        total = 0
        for i, d in enumerate(reversed(digits(s))):
            d = int(d) * (1 + i % 2)
            total += d - 9 * (d > 9)
        return total % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p[-4300:]) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(s)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [
        (m.start(), k, kind, m.end())
        for k, (kind, (pattern, valid)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text)
        if valid(m[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@settings(max_examples=400, deadline=None)
@given(st.text("a.@-_1239+ ()é", max_size=40) | st.from_regex(r"\A(\+?[0-9a@.() -]{1,9}){1,5}\Z"))
def test_settled_kinds_match_their_plain_patterns(text):
    assert [s[:3] for s in personal_spans(text) if s.kind not in ("iban", "ssn", "secret")] == plain_spans(text)


def test_checksums_and_context_decide_added_kinds():
    # Account and social security numbers made up for the test.
    assert passes_mod97("GB82 WEST 1234 5698 7654 32")
    text = "Transfer to GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; ssn 123-45-6789."
    assert [text[s.start : s.end] for s in personal_spans(text) if s.kind in ("iban", "ssn")] == [
        "GB82 WEST 1234 5698 7654 32",
        "123-45-6789",
    ]
    assert personal_spans("part 123-45-6789 of the series") == []


@pytest.mark.parametrize("number", ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"])
@pytest.mark.parametrize(
    "around", ["{}", "{} BIC WESTGB2L", "{} GBP", "{} 250", "{} 1 A", "ID12 {}", "GB12 {} EUR 40", "ID12 AB34 {} DE", "{} {}"]
)
def test_account_numbers_end_where_their_country_says(number, around):
    # Sample account numbers, in sentences made up for the test.
    text = "Account " + around.format(number, number)
    found = [text[s.start : s.end] for s in personal_spans(text) if s.kind == "iban"]
    assert found == [number] * around.count("{}")


def test_account_numbers_of_wrong_length_are_none():
    # Made up for the test: the check digits are right, the lengths are not.
    for number in ("GB49WEST123456987654321", "DE5137040044053201300"):
        assert [s for s in personal_spans("Account " + number) if s.kind == "iban"] == []


def test_long_runs_take_linear_time():
    text = "a" * 300_000 + "@" + "1" * 300_000 + " " + "+1" * 100_000
    assert isinstance(personal_spans(text), list)


def test_personal_data_of_every_row(documents):
    def settled(spans):
        return tuple(span[:3] for span in spans if span[0] not in ("iban", "ssn", "secret"))

    got = Counter((r.doc_id, settled(map(tuple, r.spans))) for r in find_personal_data(documents).collect())
    assert got == Counter((doc_id, tuple(plain_spans(text or ""))) for doc_id, text in pairs(documents))


@pytest.fixture(scope="module")
def pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_lattice_sums_over_all_segmentations(pieces):
    rng = np.random.default_rng(2)
    weights = np.log(rng.dirichlet(np.ones(pieces.vocab_size())) + 1e-12)
    lattice = SubwordLattice(pieces, weights)
    known = {pieces.id_to_piece(i): weights[i] for i in range(259, pieces.vocab_size())}

    def total(text: str) -> float:
        if not text:
            return 1.0
        ends = [end for end in range(1, len(text) + 1) if text[:end] in known]
        chance = sum(math.exp(known[text[:end]]) * total(text[end:]) for end in ends)
        if text[0] not in known:
            chance += math.exp(sum(weights[pieces.piece_to_id(f"<0x{b:02X}>")] for b in text[0].encode())) * total(text[1:])
        return chance

    for word in ("a", "there", "thering,", "über", "x🙂y", "ꙮ"):
        assert math.isclose(lattice.log_chance(word), math.log(total(WORD_START + word)), rel_tol=1e-9)


def test_scores_of_every_document(documents, tokenizer_dir):
    rows = score_documents(documents, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = [(i, i is not None and zlib.crc32(str(i).encode()) % 7 == 2, [*WORD.findall((t or "").translate(lower)), " "]) for i, t in pairs(documents)]
    counts = Counter(w for _, held_out, words in docs if not held_out for w in words)
    n, v = sum(counts.values()), len(counts)
    wanted = defaultdict(list)
    for doc_id, held_out, words in docs:
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        wanted[doc_id].append((held_out, len(words), sum(counts[w] > 0 for w in words), n, base))
    got = defaultdict(list)
    for r in rows:
        assert r.score < 0
        got[r.doc_id].append((r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score))
    assert got.keys() == wanted.keys()
    for doc_id, own in wanted.items():
        for a, b in zip(sorted(own), sorted(got[doc_id]), strict=True):
            assert a[:4] == b[:4] and math.isclose(a[4], b[4], rel_tol=1e-9)


def test_gear_hash_rolls():
    data, now = random.Random(1).randbytes(200), 0
    for i, hash_ in enumerate(gear_hashes(data).tolist()):
        now = (2 * now + int(gear()[data[i]])) % (1 << 32)
        assert hash_ == now


def test_chunks_outlive_a_shift():
    rng = random.Random(2)
    text = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3_000))
    weights = chunk_weights(text)
    assert sum(weights.values()) == len(text)
    assert containment(weights, chunk_weights("new start, " + text[:9_000] + "x" + text[9_000:])) > 0.95


def test_fingerprints_of_odd_rows(documents):
    texts = documents.withColumn("start", F.expr("substr(text, 1, 3000)"))
    found = compare_texts(texts, ["start", "lang"], keep=["doc_id", "text"]).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(pairs(documents))
    for r in found:
        own, start = chunk_weights(r.text or ""), chunk_weights((r.text or "")[:3_000])
        assert (r.n_chars, r.near_start) == (len(r.text or ""), containment(own, start))
        written = dict(part.split(":") for part in r.fingerprint.split())
        assert {int(key, 16): int(length, 16) for key, length in written.items()} == own
        assert sum(int(part.split(":")[1], 16) for part in r.start_fingerprint.split()) == sum(start.values())


def test_mixing_reaches_target_weights(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else ("small" if i % 20 else None)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"big": 1, "small": 2, None: 1}, size=1.5)
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert shares["small"] == pytest.approx(15_000, rel=0.05)
    assert shares["big"] == pytest.approx(7_500, rel=0.05) and shares[None] == pytest.approx(7_500, rel=0.05)
    assert sorted(map(tuple, mixed.collect())) != list(map(tuple, mixed.collect()))

    times = Counter(r.n for r in mixed.where("source = 'small'").groupBy("doc_id").agg({"*": "count"}).toDF("doc_id", "n").collect())
    rate = 15.0
    for k in range(10, 21):
        assert times[k] / 1_000 == pytest.approx(math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)), abs=0.04)


def test_mixing_odd_rows(documents):
    mixed = mix_sources(documents, flatten=0.0, size=3.0, copy="turn")
    assert mixed.columns == [*documents.columns, "turn"]
    whole = {tuple(row) for row in documents.collect()}
    rows = mixed.collect()
    assert all(tuple(row)[:-1] in whole for row in rows)
    assert bool(rows) == bool(whole)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(documents, flatten=0.0, size=3.0, copy="turn").collect()))


def test_numbered_copies_keep_a_column_of_the_same_name(documents):
    named = documents.withColumn("repetition", F.lit("own"))
    mixed = mix_sources(named, flatten=0.0, copy="repetition")
    assert mixed.columns == [*named.columns, "repetition_"]
    assert all(row.repetition_ >= 1 for row in mixed.collect())


def test_words_nearby_tell_secrets_from_other_codes():
    # made-up codes
    code = "3f9a07bc21de8845aa0b91c2d7e6f50318c4b2a9"
    assert [span[:3] for span in personal_spans(f'x token = "{code}" y')] == [("secret", 11, 51)]
    assert not personal_spans(f"commit {code} was merged")
    assert not personal_spans("the key is an-ordinary-long-name-of-words, or 2026-01-02-03-04-05-06-07")
