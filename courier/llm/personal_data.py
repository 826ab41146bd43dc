"""Personal data in texts: fixed patterns, and weakly supervised spans beyond them.

E-mail addresses, IP addresses, card and phone numbers in their usual form are
found by fixed patterns and always kept.  Looser patterns propose further spans:
spelled-out addresses, numbers in national notation, credentials, names after a
title.  Labelers of three kinds vote on every proposal: patterns of its form,
small gazetteers, and words around it.  Expectation-maximisation over the votes of
the whole corpus estimates how far each labeler can be trusted; its verdicts train
a logistic classifier that decides which proposals are kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.memory import releasing

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "person")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind; a match that fails its check is dropped."""
    spans: list[Span] = [("email", start, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return in_order(spans)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


#: Looser forms, by kind.  Group 1, where there is one, is the span itself.
PROPOSALS = {
    "email": re.compile(r"[\w.+-]{2,64} ?[\[(]at[\])] ?[\w-]{2,64}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z]{2,})+"),
    "phone": re.compile(r"(?:[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?<![\w.-].{12})|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4})(?![\w-])"),
    "card": re.compile(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?<![0-9-].{19})(?![0-9-])"),
    "secret": re.compile(r"""[=:]\s{0,3}["']?([A-Za-z0-9_+/-]{16,}+)"""),
    "person": re.compile(r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof)\. |(?<=name is ))([A-Z][a-z]{1,30}(?: [A-Z][a-z]{1,30})?)"),
}

#: Strings of which a text must have one for a looser form to occur in it; looking for them is much faster.
HINTS = {
    "email": ("(at)", "[at]"),
    "secret": ("=", ":"),
    "person": ("Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Prof. ", "name is "),
}

#: Words near a span that speak for its kind.
CONTEXT = {
    "email": ("mail", "contact", "write", "address"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "card": ("card", "visa", "credit", "payment"),
    "secret": ("token", "key", "secret", "password", "passwd", "pwd"),
    "person": ("name", "dear", "regards", "signed", "mr", "mrs", "ms", "dr", "prof"),
}

#: Words near a span that speak against it.
COUNTER_CONTEXT = ("isbn", "version", "order", "invoice", "sha", "md5", "commit", "checksum")

#: Beginnings and endings known for each kind: mail domains, area codes that are not given out, card issuers, key prefixes, first names.
GAZETTEER = {
    "email": ("com", "org", "net", "edu", "gov", "de", "fr", "es", "uk"),
    "phone": ("555", "800", "888"),
    "card": ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65"),
    "secret": ("sk-", "pk_", "ghp_", "AKIA", "xox", "eyJ"),
    "person": ("Anna", "Carlos", "David", "Elena", "Hans", "James", "John", "Laura", "Maria", "Marie", "Mary", "Peter", "Pierre"),
}

#: Votes: 1 for, 0 against, None when a labeler has no opinion.
LABELERS = ("form", "gazetteer", "context", "counter_context", "variety")


def votes_on(kind: str, text: str, start: int, end: int) -> tuple[int | None, ...]:
    """What each labeler says about a proposed span."""
    span, before = text[start:end], text[max(0, start - 40) : start].lower()
    digits = _digits(span)
    form = {
        "card": passes_luhn(digits),
        "phone": len(digits) == 10 and digits[0] not in "01",
        "secret": len(span) in (32, 40, 64) or (any(c.isdigit() for c in span) and any(c.isupper() for c in span)),
        "person": " " in span,
        "email": "." in span or "dot" in span,
    }[kind]
    known = span.endswith(GAZETTEER[kind]) if kind == "email" else (digits or span).startswith(GAZETTEER[kind])
    near = any(word in before for word in CONTEXT[kind])
    against = any(word in before for word in COUNTER_CONTEXT)
    letters = len(set(span))
    variety = 1 if letters >= 8 else 0 if letters <= 3 else None
    return int(form), 1 if known else None, 1 if near else None, 0 if against else None, variety


def proposals(text: str, taken: list[Span]) -> list[tuple[Span, str]]:
    """Spans of the looser forms that touch no span of ``taken``, each with its kind and votes as one short string."""
    found: list[tuple[Span, str]] = []
    used = [span[1:] for span in taken]
    for kind, pattern in PROPOSALS.items():
        if kind in HINTS and not any(hint in text for hint in HINTS[kind]):
            continue
        for match in pattern.finditer(text):
            start, end = match.span(1) if kind in ("secret", "person") else match.span()
            if all(end <= low or start >= high for low, high in used):
                votes = "".join("-" if vote is None else str(vote) for vote in votes_on(kind, text, start, end))
                found.append(((kind, start, end), f"{kind}:{votes}"))
                used.append((start, end))
    return found


def estimate_reliabilities(patterns: Counter, rounds: int = 100) -> dict[str, float]:
    """How likely each vote pattern marks personal data, by expectation-maximisation.

    Each labeler has its own rates of voting for true and for false spans, and
    each kind its own share of true ones.  The labelers start as better than
    chance; counts of one keep rates off 0 and 1.
    """
    if not patterns:
        return {}
    names = list(patterns)
    counts = np.array([patterns[name] for name in names], dtype=float)
    kinds = np.array([KINDS.index(name.partition(":")[0]) for name in names])
    votes = np.array([[{"0": 0, "1": 1, "-": 2}[v] for v in name.partition(":")[2]] for name in names])
    true = np.array([(1 + (row == 1).sum()) / (2 + (row < 2).sum()) for row in votes])
    for _ in range(rounds):
        prior = np.array([(1 + (counts * true)[kinds == k].sum()) / (2 + counts[kinds == k].sum()) for k in range(len(KINDS))])
        log_odds = np.log(prior / (1 - prior))[kinds]
        for labeler in range(votes.shape[1]):
            rates = []
            for weight in (counts * true, counts * (1 - true)):
                seen = np.bincount(votes[:, labeler], weights=weight, minlength=3)[:2] + 1
                rates.append(seen / seen.sum())
            said = votes[:, labeler] < 2
            log_odds[said] += np.log(rates[0] / rates[1])[votes[said, labeler]]
        new = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(new - true).max() < 1e-9:
            break
        true = new
    return dict(zip(names, true.tolist()))


def _features(pattern: str) -> list[float]:
    kind, _, votes = pattern.partition(":")
    return [1.0, *(float(kind == k) for k in KINDS), *(x for v in votes for x in (float(v == "1"), float(v == "0")))]


@dataclass
class SpanClassifier:
    """Weights of the final classifier; without any, no span is added to the fixed patterns."""

    weights: list[float] = field(default_factory=list)

    def keeps(self, pattern: str) -> bool:
        return bool(self.weights) and sum(w * x for w, x in zip(self.weights, _features(pattern))) > 0

    def spans(self, text: str) -> list[Span]:
        """All personal data in a text, by start and then kind."""
        found = base_spans(text)
        return in_order(found + [span for span, pattern in proposals(text, found) if self.keeps(pattern)])


def fit_classifier(patterns: Counter, rounds: int = 200) -> SpanClassifier:
    """Train the classifier on the estimated labels of all proposals, each pattern weighing as often as it occurs."""
    labels = estimate_reliabilities(patterns)
    if not labels:
        return SpanClassifier()
    rows = np.array([_features(name) for name in labels])
    truth = np.array(list(labels.values()))
    counts = np.array([patterns[name] for name in labels], dtype=float)
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (counts * p * (1 - p))[:, None]).T @ rows + np.eye(len(weights))
        step = np.linalg.solve(curve, rows.T @ (counts * (p - truth)) + weights)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return SpanClassifier(weights.tolist())


def train_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit on the votes about every proposal in every text of ``docs``.

    Executors count vote patterns; there are at most a few hundred different
    ones, however large the table is.
    """

    @releasing
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(pattern for _, pattern in proposals(text, base_spans(text)))
        yield pd.DataFrame(list(seen.items()), columns=["pattern", "n"]).astype({"pattern": "object", "n": "int64"})

    texts = docs.select("text").where(F.col("text").isNotNull())
    rows = texts.mapInPandas(count, "pattern string, n bigint").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern")
    return fit_classifier(Counter({row.pattern: row.n for row in rows.collect()}))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive), and
    ``fixed``, true where a fixed pattern found it; they are in order of start.
    Null and empty texts have no spans; null ids and repeated rows are kept; an
    empty table gives an empty result.
    """

    fields = ("kind", "start", "end", "fixed")

    @releasing
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            spans = []
            for text in texts:
                fixed = set(base_spans(text))
                spans.append([dict(zip(fields, (*span, span in fixed))) for span in classifier.spans(text)])
            yield pd.Series(spans, dtype="object")

    found = F.pandas_udf(find, "array<struct<kind:string,start:int,end:int,fixed:boolean>>", F.PandasUDFType.SCALAR_ITER)
    spans = found.asNondeterministic()(F.coalesce("text", F.lit("")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), spans.alias("spans"))


def mask_text(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with personal data masked in ``text``; null texts stay null and other columns are kept."""

    @releasing
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text and mask_text(text, classifier.spans(text)) for text in texts], dtype="object")

    masked = F.pandas_udf(mask, "string", F.PandasUDFType.SCALAR_ITER)
    return docs.withColumn("text", masked.asNondeterministic()("text"))
