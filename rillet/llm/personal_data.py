"""Find personal data in texts by weak supervision.

Exact patterns give the base spans: mail and internet addresses, payment
cards and international phone numbers.  Further candidates (passwords and
access keys, identity numbers, spelt-out mail addresses, national phone
numbers) are judged by labelers that vote or abstain: pattern, word-list and
context labelers.  Expectation-maximisation estimates how reliable each
labeler is from the votes on every candidate of the corpus, and a span
classifier is trained on the resulting probabilities.  Votes are counted by
pattern, so the driver sees a bounded table whatever the size of the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.arrow import arrow_schema, as_batch
from rillet.llm.frames import fresh, python_ready

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "identity")
#: An added span needs this probability.
SURE = 0.8

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts where its run of digits starts, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Patterns of further candidates by kind; a group named ``x`` is the span.
_FURTHER = (
    ("secret", re.compile(r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b")),
    ("secret", re.compile(r"\b(?i:password|passwd|pwd|token|secret|api[_-]?key)[\x20]?[=:][\x20]?[\"']?(?P<x>[A-Za-z0-9_+/-]{8,})")),
    ("identity", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
    ("email", re.compile(r"\b[A-Za-z0-9._-]{2,64}[\x20]?[\[(]at[\])][\x20]?[A-Za-z0-9-]{2,63}(?:[\x20]?[\[(]dot[\])][\x20]?|\.)[A-Za-z]{2,}\b")),
    ("phone", re.compile(r"(?<![0-9+(])\([0-9]{3}\)[\x20-]?[0-9]{3}[\x20-][0-9]{4}(?![0-9])")),
)
#: Words before a span that speak for personal data, by kind.
CUES = {
    "email": ("mail", "contact", "write", "reach"),
    "ip": ("ip", "address", "host", "from"),
    "card": ("card", "visa", "pay", "account"),
    "phone": ("call", "phone", "tel", "mobile", "fax", "contact"),
    "secret": ("password", "passwd", "pwd", "token", "secret", "key"),
    "identity": ("ssn", "social", "security", "identity", "passport"),
}
#: Words that speak against it: numbers and codes of public things, and stand-ins.
PUBLIC_WORDS = ("version", "isbn", "issn", "doi", "page", "section", "chapter", "figure", "example", "sample", "changeme")
#: Mail providers and country or general top-level domains.
MAIL_WORDS = ("gmail", "yahoo", "hotmail", "outlook", "mail", "com", "org", "net", "de", "fr", "es", "uk")
CONTEXT = 32


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost mail addresses: each ``@`` with the name before and the domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the exact patterns, in order of start and kind."""
    found = [(s, 0, e) for s, e in emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]  # zeros can be too many for int()
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def further_spans(text: str, base: Sequence[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that overlap neither a base span nor an earlier candidate."""
    found = []
    for kind, pattern in _FURTHER:
        for m in pattern.finditer(text):
            start, end = m.span("x") if "x" in pattern.groupindex else m.span()
            found.append((start, KINDS.index(kind), end))
    kept: list[tuple[int, int, int]] = []
    for span in sorted(found):
        if all(span[2] <= s or e <= span[0] for s, _, e in (*base, *kept[-1:])):
            kept.append(span)
    return kept


def votes(text: str, start: int, kind: int, end: int, exact: bool) -> tuple[int, ...]:
    """Each labeler's vote on a span: 1 for personal data, -1 against, 0 abstains."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start].lower()
    near = set(re.findall(r"[a-z]+", before))
    letters = sum(c.isalpha() for c in span)
    digits = sum(c.isdigit() for c in span)
    if kind == KINDS.index("secret"):  # random strings mix letters and digits, words do not
        mixed = 1 if letters and digits >= 3 else -1
    else:
        mixed = 0
    return (
        1 if exact else 0,
        1 if near & set(CUES[KINDS[kind]]) else 0,
        -1 if near & set(PUBLIC_WORDS) or any(w in span.lower() for w in PUBLIC_WORDS[-2:]) else 0,
        (1 if set(re.findall(r"[a-z]+", span.lower())) & set(MAIL_WORDS) else -1) if kind == 0 else 0,
        mixed,
        -1 if len(set(span)) <= 3 else 0,  # such as 000-00-0000
    )


def features(text: str, start: int, kind: int, end: int) -> tuple[int, ...]:
    """What the span classifier sees: kind, length, make-up and context, each in a few steps."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    digits = sum(c.isdigit() for c in span)
    return (
        kind,
        min(3, int(math.log2(max(1, len(span) // 6)))),
        digits * 3 // len(span),
        min(3, len(set(span)) // 4),
        int(bool(re.search(r"[=:][\x20]?[\"']?$", before))),
        int(bool(re.search(r"(?i)version|isbn|page|section", before))),
    )


LEVELS = (len(KINDS), 4, 4, 4, 2, 2)


def one_hot(rows: Sequence[Sequence[int]]) -> np.ndarray:
    starts = np.cumsum([0, *LEVELS[:-1]])
    out = np.zeros((len(rows), sum(LEVELS)))
    for i, row in enumerate(rows):
        out[i, starts + np.asarray(row)] = 1
    return out


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth.  They start as better
    than chance, which also tells the two classes apart.
    """
    hits = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    chance = np.log(np.tile([[[0.1, 0.5, 0.4]], [[0.4, 0.5, 0.1]]], (1, patterns.shape[1], 1)))
    prior = np.log([0.5, 0.5])
    for _ in range(rounds):
        joint = prior + np.einsum("plv,clv->pc", hits, chance)
        likely = np.exp(joint - joint.max(axis=1, keepdims=True))
        likely /= likely.sum(axis=1, keepdims=True)
        weight = likely * counts[:, None]
        # Votes worth a hundredth of the corpus keep the labelers' first estimates alive.
        kept = max(1.0, counts.sum() / 100)
        start = np.array([[0.1, 0.5, 0.4], [0.4, 0.5, 0.1]])[:, None, :] * kept
        table = np.einsum("pc,plv->clv", weight, hits) + start
        chance = np.log(table / table.sum(axis=2, keepdims=True))
        prior = np.log((weight.sum(axis=0) + kept) / (counts.sum() + 2 * kept))
    return likely[:, 0]


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier."""

    weights: np.ndarray

    def sure(self, rows: Sequence[Sequence[int]]) -> np.ndarray:
        return 1 / (1 + np.exp(-one_hot(rows) @ self.weights)) >= SURE


def fit_spans(counted: Counter) -> SpanModel:
    """Train the classifier on counts of (votes, features)."""
    if not counted:
        return SpanModel(np.zeros(sum(LEVELS)))
    keys = sorted(counted)
    counts = np.array([counted[k] for k in keys], dtype=float)
    truth = estimate(np.array([k[0] for k in keys]), counts)
    x, share = one_hot([k[1] for k in keys]), counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights += 2.0 * (x.T @ (share * (truth - guess)) - 1e-5 * weights)
    return SpanModel(weights)


def train_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Count the labelers' votes on every candidate of all whole texts and train on them."""
    python_ready(docs.sparkSession)
    columns = "votes array<int>, features array<int>, n long"
    schema = arrow_schema(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for content in batch.column(0).to_pylist():
                if content:
                    base = base_spans(content)
                    seen.update((votes(content, *s, True), features(content, *s)) for s in base)
                    further = further_spans(content, base)
                    seen.update((votes(content, *s, False), features(content, *s)) for s in further)
            yield as_batch([(*k, n) for k, n in seen.items()], schema)

    found = docs.select(text).mapInArrow(count, columns).groupBy("votes", "features").agg(F.sum("n"))
    # Votes and features have a few steps each: the table is bounded, whatever the corpus.
    return fit_spans(Counter({(tuple(v), tuple(f)): n for v, f, n in found.collect()}))


def find_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, base) of all personal data of a text, in order."""
    base = base_spans(text)
    found = [(s, k, e, True) for s, k, e in base]
    if further := further_spans(text, base):
        sure = model.sure([features(text, *s) for s in further])
        found += [(s, k, e, False) for (s, k, e), ok in zip(further, sure) if ok]
    return [(KINDS[k], s, e, b) for s, k, e, b in sorted(found)]


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``spans``, the personal data of each whole text, and ``redacted``.

    A span has a ``kind``, ``start`` and ``end`` in code points (end
    exclusive) and tells whether an exact pattern found it (``base``); spans
    stand in order of start and kind.  ``redacted`` is the text with each
    span replaced by its kind, such as ``<email>``; overlapping spans become
    one.  Null and empty texts have no spans and stay as they are.  Repeated
    rows are treated alike; columns of the two names are replaced.
    """
    spark = docs.sparkSession
    python_ready(spark)
    shared, found = spark.sparkContext.broadcast(model), fresh("found")
    kind = "struct<spans: array<struct<kind: string, start: int, end: int, base: boolean>>, redacted: string>"
    arrow_type = arrow_schema(f"x {kind}").field(0).type

    @F.arrow_udf(kind)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for content in column.to_pylist():
                spans = find_spans(content, shared.value) if content else []
                named = [dict(zip(("kind", "start", "end", "base"), s)) for s in spans]
                rows.append({"spans": named, "redacted": redact(content, spans)})
            yield pa.array(rows, arrow_type)

    return (
        docs.withColumn(found, find(text))
        .withColumn("spans", F.col(found)["spans"])
        .withColumn("redacted", F.col(found)["redacted"])
        .drop(found)
    )


def redact(text: str | None, spans: Sequence[tuple[str, int, int, bool]]) -> str | None:
    """The text with its spans, given in order, replaced by their kinds."""
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
