"""Personal data in texts: fixed formats, and further spans picked by boosted trees.

E-mail addresses, IPv4 addresses, card numbers and international phone numbers
are found by their formats and always reported. Loose generators then propose
everything that resembles such data: numbers with separators, tokens with an at
sign, written-out addresses, account numbers, long mixed codes, and whatever is
assigned to a name such as "password". Proposals may overlap each other.
Gradient-boosted trees score them by format and context, and a threshold
calibrated on held-out rows decides which are reported as well.

The trees learn from a bounded sample of the texts themselves: a proposal that
holds a fixed-format match or is assigned to a name such as "password" is an
example, any other a counterexample. Their features leave out what these tests
look at (check digits, the plus sign, number ranges, the assignment), so that
near misses of a format, and credentials without a name, score like the examples.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import sampled_texts
from paddock.tables import load

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Every number-like match lies inside one such run, apart from a leading plus sign.
NUMERIC_RUN = re.compile(r"[0-9][0-9 ().-]+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def fixed_spans(text: str) -> list[Span]:
    """Matches of the fixed formats, by kind and then by start; positions count code points."""
    spans = list(_emails(text))
    numbers: dict[str, list[Span]] = {"ip": [], "card": [], "phone": []}
    for run in NUMERIC_RUN.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        numbers["ip"] += [("ip", *m.span()) for m in IP.finditer(text, start, end) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split("."))]
        for m in CARD.finditer(text, start, end):
            digits = "".join(DIGITS.findall(m.group())) if m.end() - m.start() < 40 else ""
            if 13 <= len(digits) <= 19 and _luhn(digits):
                numbers["card"].append(("card", *m.span()))
        if start and text[start - 1] == "+":
            m = PHONE.match(text, start - 1, end)
            if m and 9 <= len(DIGITS.findall(m.group())) <= 15:
                numbers["phone"].append(("phone", *m.span()))
    return spans + numbers["ip"] + numbers["card"] + numbers["phone"]


#: Words that announce contact or payment details.
CUES = re.compile(r"(?i)\b(?:tel|phone|fon|mobil|call|fax|mail|contact|kontakt|card|karte|carte|tarjeta|iban|konto|account|ssn|passport|ip|host|server)\b")
CREDENTIAL = r"(?i)(?:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
ASSIGNED = re.compile(CREDENTIAL + "$")
ASSIGNED_VALUE = re.compile(CREDENTIAL + r"([^\s\"'<>,;]{4,})")
WRITTEN_ADDRESS = re.compile(r"(?i)\b[a-z0-9._-]{1,64}[ ]?[\[(]?\bat\b[\])]?[ ]?[a-z0-9-]{1,63}[ ]?[\[(]?\bdot\b[\])]?[ ]?[a-z]{2,12}\b")
CODE = re.compile(r"[A-Za-z0-9_-]{12,}")
COUNTRY_CODE = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}\Z")
#: Account numbers whose groups may hold letters.
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b")


def proposals(text: str) -> list[Span]:
    """Overlapping spans that resemble personal data: high recall, low precision."""
    found = []
    for run in NUMERIC_RUN.finditer(text):
        start, end = run.start(), run.start() + len(run.group().rstrip(" ().-"))
        if len(DIGITS.findall(text, start, end)) >= 7 and not text[end : end + 1].isalnum():
            if COUNTRY_CODE.search(text[max(0, start - 3) : start]):
                found.append(("number", start - 2, end))
            elif not text[start - 1 : start].isalnum():
                found.append(("number", start - (start > 0 and text[start - 1] in "+("), end))
    found += [("number", *m.span()) for m in ACCOUNT.finditer(text)]
    at = text.find("@")
    while at >= 0:
        start, end = at, at + 1
        while start and at - start < 64 and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and end - at < 255 and not text[end].isspace():
            end += 1
        if start < at and end > at + 1:
            found.append(("handle", start, end))
        at = text.find("@", end)
    lowered = text.lower()
    if "dot " in lowered or "dot]" in lowered or "dot)" in lowered:
        found += [("handle", *m.span()) for m in WRITTEN_ADDRESS.finditer(text)]
    found += [("code", *m.span()) for m in CODE.finditer(text) if DIGITS.search(m.group()) and not m.group().isdigit()]
    found += [("code", m.start(1), m.start(1) + len(m.group(1).rstrip(".:)]}"))) for m in ASSIGNED_VALUE.finditer(text) if m.group(1).rstrip(".:)]}")]
    return list(dict.fromkeys(found))


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span."""
    kind, start, end = span
    body = text[start:end]
    digits = sum(c.isdigit() for c in body)
    groups = [len(g) for g in re.split(r"[^0-9]+", body) if g]
    before = text[max(0, start - 40) : start]
    return [
        ("number", "handle", "code").index(kind), end - start, digits, sum(c.isalpha() for c in body), len(groups), max(groups, default=0), min(groups, default=0),
        body.count("."), body.count("-"), body.count(" "), body.count("("), body.rfind(".") > body.find("@") >= 0, bool(CUES.search(before)), before[-1:].isspace() or not before, before[-2:-1].isalpha(),
    ]


@dataclass(frozen=True)
class SpanModel:
    """Depth-two boosted trees as (feature, cut, feature below, cut, feature above, cut, four leaf values), and the reporting threshold."""

    trees: tuple
    base: float
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        margin = np.full(len(rows), self.base)
        for top, cut, low, low_cut, high, high_cut, leaves in self.trees:
            above = rows[:, top] > cut
            second = np.where(above, rows[:, high] > high_cut, rows[:, low] > low_cut)
            margin += np.asarray(leaves)[2 * above + second]
        return 1 / (1 + np.exp(-margin))


def _split(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """The feature and cut that gain most."""
    best = (0.0, 0, float("inf"))
    for feature in range(rows.shape[1]):
        for cut in np.unique(np.quantile(rows[:, feature], np.linspace(0, 1, 17)[:-1])) if len(rows) else ():
            above = rows[:, feature] > cut
            g, h = slope[above].sum(), curve[above].sum()
            gain = g * g / (h + 1) + (slope.sum() - g) ** 2 / (curve.sum() - h + 1) - slope.sum() ** 2 / (curve.sum() + 1)
            if gain > best[0] + 1e-9:
                best = (gain, feature, float(cut))
    return best[1:]


def boost(rows: np.ndarray, positive: np.ndarray, held_out: np.ndarray, rounds: int = 30, rate: float = 0.3, precision: float = 0.95) -> SpanModel:
    """Fit the trees on the rows that are not held out; calibrate the threshold on those that are.

    The threshold is the lowest score above which at least the share
    ``precision`` of the held-out proposals are examples. Without such a score,
    or without both classes, nothing beyond the fixed formats is reported.
    """
    seen, wanted = rows[~held_out], positive[~held_out].astype(float)
    if not held_out.any() or len(np.unique(wanted)) < 2:
        return SpanModel((), 0.0, 2.0)
    base = float(np.log(wanted.mean() / (1 - wanted.mean())))
    trees, margin = [], np.full(len(seen), base)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = wanted - chance, chance * (1 - chance)
        top, cut = _split(seen, slope, curve)
        above = seen[:, top] > cut
        low, high = (_split(seen[side], slope[side], curve[side]) for side in (~above, above))
        second = np.where(above, seen[:, high[0]] > high[1], seen[:, low[0]] > low[1])
        leaf = 2 * above + second
        leaves = rate * np.bincount(leaf, slope, 4) / (np.bincount(leaf, curve, 4) + 1)
        trees.append((top, cut, *low, *high, tuple(leaves.tolist())))
        margin += leaves[leaf]
    model = SpanModel(tuple(trees), base, 2.0)
    scores = model.score(rows[held_out])
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum(positive[held_out][order]) / np.arange(1, len(order) + 1)
    last_of_score = np.append(np.diff(scores[order]) < 0, True)
    good = np.flatnonzero((share >= precision) & last_of_score)
    return SpanModel(tuple(trees), base, float(scores[order][good[-1]]) if good.size else 2.0)


class Covered:
    """Spans of a text, asked whether a further span overlaps any of them; a question takes logarithmic time."""

    def __init__(self, spans: list[Span]) -> None:
        ordered = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in ordered]
        self.reach = list(accumulate((end for _, end in ordered), max))

    def overlaps(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.reach[before - 1] > span[1]

    def add(self, span: Span) -> None:
        """Add a span that overlaps none of the others."""
        place = bisect_left(self.starts, span[1])
        self.starts.insert(place, span[1])
        self.reach.insert(place, span[2])


def _examples(text: str | None) -> list[tuple[list[float], bool]]:
    fixed = Covered(fixed_spans(text or ""))
    return [(features(text, p), fixed.overlaps(p) or bool(ASSIGNED.search(text[max(0, p[1] - 24) : p[1]]))) for p in proposals(text or "")]


def train(documents: DataFrame, id_column: str = "doc_id", text: str = "text", sample: int = 4000) -> SpanModel:
    """Fit the trees on the proposals in ``sample`` texts, picked by a hash of the id; every fourth text calibrates the threshold."""

    @F.pandas_udf("array<struct<features: array<double>, example: boolean>>")
    def examples(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"features": [float(x) for x in f], "example": e} for f, e in _examples(t)])

    rows = sampled_texts(documents, id_column, text, sample).select(id_column, F.explode(examples(text)).alias("e")).orderBy(id_column, "e").select(
        (F.pmod(F.xxhash64(F.lit("calibration"), id_column), F.lit(4)) == 0).alias("held_out"), "e.*"
    ).collect()
    if not rows:
        return SpanModel((), 0.0, 2.0)
    return boost(np.array([r.features for r in rows]), np.array([r.example for r in rows]), np.array([r.held_out for r in rows]))


def find_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Fixed-format spans, and the model's further spans: best first, none overlapping another."""
    if not text:
        return [], []
    fixed = fixed_spans(text)
    added: list[Span] = []
    if model.trees and model.threshold <= 1:
        known, taken = Covered(fixed), Covered([])
        open_spans = [p for p in proposals(text) if not known.overlaps(p)]
        if open_spans:
            scores = model.score(np.array([features(text, p) for p in open_spans], float))
            for i in np.argsort(-scores, kind="stable"):
                if scores[i] >= model.threshold and not taken.overlaps(open_spans[i]):
                    added.append(open_spans[i])
                    taken.add(open_spans[i])
    return fixed, sorted(added)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_spans(text: str | Column, model: SpanModel) -> Column:
    """A struct column (fixed, added) of comma-joined ``kind:start:end`` spans; both are empty for null and empty texts."""

    @F.pandas_udf("fixed string, added string")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tuple(map(_listed, find_spans(t, model))) for t in texts], columns=["fixed", "added"])

    return find(text)


def redact(text: str | Column, model: SpanModel) -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""

    def clean(text: str | None) -> str | None:
        fixed, added = find_spans(text, model)
        parts, end = [], 0
        for kind, start, stop in sorted(fixed + added, key=lambda s: (s[1], -s[2])):
            if start >= end:
                parts += [text[end:start], f"<{kind.upper()}>"]
            end = max(end, stop)
        return "".join([*parts, text[end:]]) if parts else text

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return replace(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the fixed-format spans, and all spans of personal data in every document."""
    documents = load(spark, folder, "documents")
    found = documents.select("doc_id", personal_spans("text", train(documents)).alias("found")).select("doc_id", "found.*")
    counts = [F.regexp_count("fixed", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("fixed", 256).alias("base_sha256"), F.array_join(F.filter(F.array("fixed", "added"), lambda s: s != ""), ",").alias("spans"))


def redact_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced in their texts and ``n_chars`` brought up to date."""
    cleaned = documents.withColumn("text", redact("text", train(documents)))
    return cleaned.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(documents.schema["n_chars"].dataType)).select(*documents.columns)
