"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Fixed rules find the well-formed cases. For looser ones, such as a phone number
without a plus sign or an address written "name at domain dot com", several weak
labelers vote: the shape of the span, word and number lists, and the context.
How far each labeler can be trusted is estimated from how they agree over the whole
corpus, by expectation-maximisation. The resulting probabilities train a small
classifier, which decides about the looser spans. The spans of the fixed rules
are part of the evidence and always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.common import read_table, texts_of

KINDS = ("email", "ip", "card", "phone")
ACCEPTED_PROBABILITY = 0.9
CONTEXT_CHARS = 40

LOCAL_PART = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE_PHONE = re.compile(r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}")
# What follows the local part of an address such as "name (at) domain (dot) com".
SPELLED_DOMAIN = re.compile(r"[ (\[]{1,2}at[ )\]]{1,2}[A-Za-z0-9-]{1,63}[ (\[]{1,2}dot[ )\]]{1,2}"
                            r"[A-Za-z]{2,12}")
# Four groups of four digits with other separators than a card number has.
LOOSE_CARD = re.compile(r"(?<![0-9])[0-9]{4}(?:[ ._/-]{1,2}[0-9]{4}){3}(?![0-9])")
# An address written so that no program takes it for one, such as "10[.]0[.]0[.]1".
LOOSE_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?: ?[(\[]\.[)\]] ?| dot )[0-9]{1,3}){3}(?![0-9])")

# Generic top-level domains; any two letters may be a country's.
TOP_DOMAINS = frozenset(
    "com org net edu gov mil int info biz name pro aero coop museum jobs mobi travel tel cat asia post "
    "app blog cloud club design dev digital email global group live media news online page shop site "
    "space store studio team tech today website wiki work world xyz".split())
# First digits of card numbers, by network: Visa, Mastercard, Discover, UnionPay, JCB, Maestro.
CARD_ISSUERS = re.compile(r"4|5[0-5]|2[2-7]|6011|64[4-9]|65|62|35|5[678]|6[37]")
# Area codes and exchanges that are not in use.
UNUSED_AREAS = re.compile(r"\(?(?:[01]|.11|.9|37|96)|\(?...\)?[ .-][01]")
# First numbers of networks that no host on the internet has.
UNUSED_NETWORKS = frozenset([0, *range(240, 256)])
# Words that announce personal data, and marks and words that announce other numbers.
CUES = re.compile(r"\b(?:e-?mail|mail|contact|write|tel|phone|call|fax|mobile|cell|card|visa|"
                  r"mastercard|host|server|address)\b", re.I)
NO_CUES = re.compile(r"(?:[=#$/_]|\b(?:no|id|isbn|version|order|item|page|part)\b)[^\w]*$", re.I)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[Span]:
    for run in DOTTED.finditer(text):
        if run.end() - run.start() < 7:
            continue
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield "ip", start, end
            start = end + 1


def well_formed(text: str) -> list[Span]:
    """Spans of the fixed rules, leftmost first and without overlap per kind, by start and kind.

    e-mail: local part, ``@``, domain with a dot; IP: four numbers up to 255; card: 14
    to 19 digits with a valid check digit; phone: ``+`` and 10 to 15 digits. The time
    is linear in the text.
    """
    found = list(_emails(text)) if "@" in text else []
    found += _addresses(text)
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def loose(text: str, taken: list[Span]) -> list[Span]:
    """Looser candidates that overlap no span in ``taken``, nor each other."""
    found = [("phone", m.start() - text.endswith("(", 0, m.start()), m.end())
             for m in LOOSE_PHONE.finditer(text)]
    found += [("card", *m.span()) for m in LOOSE_CARD.finditer(text)]
    found += [("ip", *m.span()) for m in LOOSE_IP.finditer(text)]
    for match in SPELLED_DOMAIN.finditer(text) if "dot" in text else ():
        start = match.start()
        while start > 0 and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
    free, kept = 0, []
    for span in sorted(found, key=lambda s: s[1:]):
        if span[1] >= free and not any(s < span[2] and span[1] < e for _, s, e in taken):
            kept.append(span)
            free = span[2]
    return kept


def votes(text: str, span: Span) -> tuple[int, ...]:
    """What each labeler says: 1 personal data, 0 not, -1 no opinion."""
    kind, start, end = span
    body, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start]
    around = text[start - 1:start] + text[end:end + 1]
    shape = int(not any(c.isalnum() or c in "_-" for c in around))
    if kind == "email":
        ending = re.split(r"[^A-Za-z0-9]+", body)[-1].lower()
        listed = int(ending in TOP_DOMAINS or len(ending) == 2)
        spelled = int("@" in body or body.count("(") + body.count("[") >= 2)
    elif kind == "phone":
        listed = int(body[0] == "+" or not UNUSED_AREAS.match(body))
        spelled = int(body[0] in "+(" or len(set(re.sub("[0-9]", "", body))) == 1)
    elif kind == "card":
        digits = re.sub("[^0-9]", "", body)
        listed, spelled = int(bool(CARD_ISSUERS.match(digits))), int(luhn(digits))
    else:
        parts = [int(p[-4:]) for p in re.findall("[0-9]+", body)]
        listed, spelled = int(parts[0] not in UNUSED_NETWORKS), int(max(parts) <= 255)
    context = 1 if CUES.search(before) else 0 if NO_CUES.search(before) else -1
    return shape, listed, spelled, context


@dataclass(frozen=True)
class SpanClassifier:
    """Accepts looser spans by their kind and the labelers' votes."""

    accepted: frozenset = field(default_factory=frozenset)

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The spans of the fixed rules, and all spans."""
        base = well_formed(text)
        more = [s for s in loose(text, base) if (s[0], votes(text, s)) in self.accepted]
        return base, sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0]))) if more else base


def reliabilities(pattern: np.ndarray, count: np.ndarray, known: np.ndarray,
                  turns: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    The start is the majority vote. Each turn estimates how often every labeler says 1
    on true and on false spans, and weighs the votes by that. ``known`` patterns come
    from spans of the fixed rules and stay true.
    """
    said = pattern >= 0
    belief = np.where(known, 1, ((pattern == 1).sum(1) + 0.5) / (said.sum(1) + 1))
    for _ in range(turns):
        odds = np.log((belief @ count + 1) / ((1 - belief) @ count + 1))
        for j in range(pattern.shape[1]):
            yes, on = pattern[:, j] == 1, said[:, j]
            p = ((belief * count)[yes].sum() + 2) / ((belief * count)[on].sum() + 3)
            q = (((1 - belief) * count)[yes].sum() + 1) / (((1 - belief) * count)[on].sum() + 3)
            odds = odds + np.where(on, np.where(yes, np.log(p / q), np.log((1 - p) / (1 - q))), 0)
        belief = np.where(known, 1, 1 / (1 + np.exp(-np.clip(odds, -50, 50))))
    return belief


def train(rows: list[tuple[str, tuple[int, ...], bool, int]]) -> SpanClassifier:
    """Train on (kind, votes, found by a fixed rule, number of spans).

    Logistic regression on the estimated beliefs.
    """
    if not rows:
        return SpanClassifier()
    pattern = np.array([v for _, v, *_ in rows])
    known = np.array([k for _, _, k, _ in rows])
    count = np.array([n for *_, n in rows], float)
    belief = reliabilities(pattern, count, known)

    def features(spans: list[tuple]) -> np.ndarray:
        return np.array([[*(k == name for name in KINDS), *(x == 1 for x in v), *(x == 0 for x in v)]
                         for k, v, *_ in spans], float)

    x = features(rows)
    weight, importance = np.zeros(x.shape[1]), np.log1p(count) / np.log1p(count).sum()
    for _ in range(3000):
        p = 1 / (1 + np.exp(-x @ weight))
        weight -= 2.0 * (x.T @ (importance * (p - belief)) + 1e-4 * weight)
    combinations = [(k, v) for k in KINDS for v in product((-1, 0, 1), repeat=pattern.shape[1])]
    odds = features(combinations) @ weight
    return SpanClassifier(frozenset(
        c for c, o in zip(combinations, odds) if 1 / (1 + np.exp(-o)) >= ACCEPTED_PROBABILITY))


def learn(docs: DataFrame) -> SpanClassifier:
    """Count the labelers' votes on all candidate spans of all texts, and train on the counts.

    There are a few hundred possible combinations of kind and votes, for any corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for text in batch.column(1).to_pylist():
                base = well_formed(text)
                seen += [(s[0], votes(text, s), True) for s in base]
                seen += [(s[0], votes(text, s), False) for s in loose(text, base)]
            kinds, said, known = zip(*seen) if seen else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(said, pa.list_(pa.int32())),
                 pa.array(known, pa.bool_())], ["kind", "votes", "known"])

    counted = texts_of(docs).mapInArrow(
        run, "kind string, votes array<int>, known boolean").groupBy(
        "kind", "votes", "known").agg(F.count(F.lit(1)).alias("n"))
    return train(sorted((r["kind"], tuple(r["votes"]), r["known"], r["n"])
                        for r in counted.collect()))


def find(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``doc_id``, ``base`` and ``spans``: arrays of (kind, start, end) in code points, end exclusive.

    ``base`` has the spans of the fixed rules, ``spans`` these and the accepted looser
    ones. Null and empty texts have none; repeated rows are searched each.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    names = ("kind", "start", "end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classifier.spans(t) for t in batch.column(1).to_pylist()]
            columns = [pa.array([[dict(zip(names, s)) for s in f[i]] for f in found], spans)
                       for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:string,start:int,end:int>>"
    return texts_of(docs).mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")


def mask(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind in angle brackets, such as ``<email>``.

    Of overlapping spans the first one names the replacement. Null texts stay null;
    all other columns are passed through.
    """
    at = docs.columns.index(text)

    def hide(value: str | None) -> str | None:
        if not value:
            return value
        parts, free = [], 0
        for kind, start, end in classifier.spans(value)[1]:
            if start >= free:
                parts += [value[free:start], f"<{kind}>"]
            free = max(free, end)
        return "".join([*parts, value[free:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hidden = pa.array([hide(t) for t in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, text, hidden)

    return docs.mapInArrow(run, docs.schema)


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of a folder of tables: counts, a digest and the spans."""
    docs = read_table(spark, folder, "documents")
    found = find(docs, learn(docs))
    written = {c: F.array_join(F.transform(
        c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for c in ("base", "spans")}
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written["base"], 256).alias("base_sha256"),
                        written["spans"].alias("spans"))
