"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their scores."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.session import read_table


class Span(NamedTuple):
    kind: str
    start: int  # in code points
    end: int  # exclusive
    score: float


# The patterns match what their plain forms match.  The lookbehinds only keep
# a search from starting again inside a run that has already failed, which
# would take quadratic time on long runs.
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
MAIL_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
#: Keys and tokens of random letters and digits; also ids and checksums, so nearby words decide.
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

#: Countries by the length of their account numbers without spaces: those in the ISO 13616
#: registry and those that use such numbers without being in it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: What follows the country code and check digits, by country.
IBAN_RESTS = {
    country: re.compile(rf"(?:\x20?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}

#: The order of kinds that start at the same place.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
#: The kinds that patterns and checksums settle alone; the others need ``LEAST_SCORE``.
SETTLED = frozenset(KINDS[:4])
LEAST_SCORE = 0.5
#: Score of a confirmed span before its context is read.
BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "secret": 0.3}
#: Words that make a kind likelier when they stand near a span.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social", "security"),
    "secret": ("token", "secret", "password", "passwd", "key", "apikey", "credential", "credentials", "bearer"),
}
CONTEXT_CHARACTERS, CONTEXT_BONUS = 40, 0.3


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = {str(d): sum(divmod(2 * d, 10)) for d in range(10)}
    return (sum(map(int, digits[-1::-2])) + sum(twice[d] for d in digits[-2::-2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping mail addresses, found from their ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAIL_NAME_CHARACTERS:
            start -= 1
        match = MAIL_DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _account_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping bank account numbers with right check digits.

    The country fixes where a number ends, as words and amounts in capitals may
    follow it.  A proposal that fails uses up no text.
    """
    done = 0
    for head in IBAN_HEAD.finditer(text):
        if head.start() >= done and (rest := IBAN_RESTS.get(head[1])):
            match = rest.match(text, head.end())
            if match and passes_mod97(head[0] + match[0]):
                done = match.end()
                yield head.start(), done


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _looks_random(text: str) -> bool:
    """Whether letters and digits alternate often enough that words, numbers and dates are ruled out."""
    return len(set(text)) >= 10 and len(re.findall("[0-9]+", text)) >= 3 and any(c.isalpha() for c in text)


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every span that its pattern and its validator accept."""
    yield from (("email", *span) for span in _mail_spans(text))
    for match in ADDRESS.finditer(text):
        if _is_address(match[0]):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := digits_of(match[0])) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(digits_of(match[0])) <= 15:
            yield "phone", *match.span()
    yield from (("iban", *span) for span in _account_spans(text))
    for match in SOCIAL_SECURITY.finditer(text):
        yield "ssn", *match.span()
    for match in SECRET.finditer(text):
        if _looks_random(match[0]):
            yield "secret", *match.span()


def personal_spans(text: str | None) -> list[Span]:
    """All spans of personal data in a text, by start and then kind."""
    text, found = text or "", []
    for kind, start, end in _confirmed(text):
        near = text[max(0, start - CONTEXT_CHARACTERS) : start] + " " + text[end : end + CONTEXT_CHARACTERS]
        words = set(re.findall("[a-z]+", near.lower()))
        score = min(1.0, BASE_SCORES[kind] + CONTEXT_BONUS * (not words.isdisjoint(CONTEXT[kind])))
        if kind in SETTLED or score >= LEAST_SCORE:
            found.append(Span(kind, start, end, score))
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of kind, start, end and score, for every row of ``docs``.

    Positions count code points and ``end`` is exclusive.  Null and empty texts
    have no spans; rows with equal ids are searched one by one.  Other columns
    are ignored.
    """
    kinds = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[span._asdict() for span in personal_spans(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kinds)], ["doc_id", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {key}, spans array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.select("doc_id", "text").mapInArrow(run, columns)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the four settled kinds, a digest of their places, and the places of all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    settled = F.filter("spans", lambda span: span["kind"].isin(*sorted(SETTLED)))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(places(settled), 256).alias("base_sha256"), places("spans").alias("spans"))
