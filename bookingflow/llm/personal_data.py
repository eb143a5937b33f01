"""Finding personal data and credentials in texts.

Four kinds have an exact form and are always reported: e-mail addresses, IP addresses,
payment card numbers that pass their check digit, and international phone numbers. Other
values, such as passwords and access keys, have no single form. They are learned without
hand-made labels: simple labelers (form, issuer prefixes, words nearby, plain numbers) vote
on every other value that might be one; Spark counts the vote patterns over the corpus;
expectation-maximisation estimates from the counts how reliable each labeler is; and a
logistic classifier over votes and character statistics, fitted to the resulting
probabilities, decides on each span. It is fitted on at most SAMPLE values, taken by hash.

Texts are scanned once to count votes and once to report, and never shuffled.

Defined results: a null text is an empty one and has no spans; repeated rows are reported
alike; an empty table gives an empty result. Places count code points, ends are exclusive.
"""

from __future__ import annotations

import hashlib
import re
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.session import Tables

KINDS = ("email", "ip", "card", "phone", "secret")
SAMPLE = 20_000

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A stretch that holds any IP, card or phone number whole.
NUMBERS = re.compile(r"[0-9+][0-9 .()+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Values that may be secrets: eight or more characters with a digit, or an access key by its prefix.
VALUE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z_+/-]*+[0-9][A-Za-z0-9_+/-]*")
KEY = re.compile(r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
#: Hexadecimal and letter-digit keys in either case, and keys of mixed case with any other characters.
SECRET_FORM = re.compile(r"AKIA[A-Z0-9]{16}|(?=.*[A-Fa-f])(?=.*[0-9])(?:[0-9a-f]{12,}|[0-9A-F]{12,})|"
                         r"(?=.*[A-Za-z])(?=.*[0-9])[A-Za-z0-9]{20,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])\S{20,}")
ISSUERS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk_live_", "sk-", "xoxb-", "xoxp-")
NEARBY = re.compile(r"passw(?:or)?d|pwd|secret|token|api.?key|auth|bearer|credential", re.IGNORECASE)
PLAIN = re.compile(r"[0-9+/-]+|[0-9]+[a-z]{1,3}|[A-Za-z]+[0-9]{1,4}")
#: Characters before a value in which words nearby count.
BEFORE = 24


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        doubled = int(digit) * (1 + i % 2)
        total += doubled - 9 * (doubled > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Each address has one @; what stands before it reaches back to the last one or the last match."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            found.append((at - local, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the kinds with an exact form."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for stretch in NUMBERS.finditer(text):
        low, high = stretch.span()
        if high - low < 7:
            continue
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text, low, high)
                  if all(len(x) < 4 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in m[0].split(".")))]
        for m in CARD.finditer(text, low, high):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text, low, high)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def possible_secrets(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Values outside the given spans that the labelers should vote on."""
    found = {m.span() for m in VALUE.finditer(text) if m.end() - m.start() >= 8}
    if "AKIA" in text:
        found |= {m.span() for m in KEY.finditer(text)}
    out, k = [], 0
    for a, b in sorted(found):
        while k < len(taken) and taken[k][2] <= a:
            k += 1
        if k == len(taken) or taken[k][0] >= b:
            out.append((a, b))
    return out


def votes(text: str, a: int, b: int) -> tuple[int, ...]:
    """Each labeler's vote: 1 for a secret, 0 against, -1 for none."""
    value = text[a:b]
    return (1 if SECRET_FORM.fullmatch(value) else 0, 1 if value.startswith(ISSUERS) else -1,
            1 if NEARBY.search(text, max(0, a - BEFORE), a) else -1, 0 if PLAIN.fullmatch(value) else -1)


def features(value: str, cast: tuple[int, ...]) -> list[float]:
    digits, capitals = sum(c.isdigit() for c in value), sum(c.isupper() for c in value)
    return [1.0, *[float(v == 1) for v in cast], *[float(v == 0) for v in cast], log(len(value)) - 2.5,
            digits / len(value) - 0.5, capitals / len(value), len(set(value)) / len(value) - 0.5]


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The chance of a secret for each vote pattern, from how often patterns occur. Labelers start as
    fairly reliable, which also counts as a few votes seen, so the two classes keep their meaning."""
    cast = np.array([p for p, _ in patterns])
    count = np.array([n for _, n in patterns], dtype=float)
    yes = np.tile([[0.1], [0.8]], cast.shape[1])  # chance of voting 1 rather than 0, by class and labeler
    share = 0.5
    for _ in range(rounds):
        odds = np.array([np.where(cast == 1, np.log(y), np.where(cast == 0, np.log(1 - y), 0)).sum(axis=1) for y in yes])
        chance = 1 / (1 + np.exp(odds[0] - odds[1]) * (1 - share) / share)
        for k, weight in enumerate((count * (1 - chance), count * chance)):
            ones, all_ = weight @ (cast == 1), weight @ (cast >= 0)
            yes[k] = (ones + 10 * (0.1, 0.8)[k]) / (all_ + 10)
        share = float((count @ chance + 1) / (count.sum() + 2))
    return dict(zip(map(tuple, cast.tolist()), chance.tolist()))


def fit_weights(rows: np.ndarray, chance: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - p) - penalty * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def learn_secrets(docs: DataFrame, sample: int = SAMPLE) -> list[float] | None:
    """Weights of the span classifier, or None if no text holds a possible secret."""
    def cast(batches):
        for batch in batches:
            out = []
            for text in batch["text"]:
                if text:
                    for a, b in possible_secrets(text, exact_spans(text)):
                        own = votes(text, a, b)
                        out.append((list(own), features(text[a:b], own), text[a:b]))
            yield pd.DataFrame(out, columns=["votes", "features", "value"])

    found = docs.select("text").mapInPandas(cast, "votes array<int>, features array<double>, value string")
    found = found.select("votes", "features", F.xxhash64("value").alias("spot")).persist()
    try:
        patterns = [(tuple(r["votes"]), r["count"]) for r in found.groupBy("votes").count().collect()]
        rows = found.orderBy("spot", "features").limit(sample).collect()
    finally:
        found.unpersist()
    if not patterns:
        return None
    chance = estimate_reliability(sorted(patterns))
    return fit_weights(np.array([r["features"] for r in rows]), np.array([chance[tuple(r["votes"])] for r in rows])).tolist()


def all_spans(text: str, weights: list[float] | None) -> tuple[list, list]:
    """The exact spans, and these together with the learned ones."""
    exact = exact_spans(text)
    if weights is None:
        return exact, exact
    learned = [(a, 4, b) for a, b in possible_secrets(text, exact)
               if np.dot(weights, features(text[a:b], votes(text, a, b))) > 0]
    return exact, sorted(exact + learned)


def _listed(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, the number of spans of each exact kind, their digest, and
    all spans as text."""
    weights = learn_secrets(docs)

    def report(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                exact, spans = all_spans(text or "", weights)
                kinds = [kind for _, kind, _ in exact]
                out.append((doc, *[kinds.count(k) for k in range(4)],
                            hashlib.sha256(_listed(exact).encode()).hexdigest(), _listed(spans)))
            yield pd.DataFrame(out, columns=["doc_id", *[f"n_{k}" for k in KINDS[:4]], "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInPandas(
        report, f"doc_id {dict(docs.dtypes)['doc_id']}, n_email long, n_ip long, n_card long, n_phone long, "
                "base_sha256 string, spans string")


def redacted(text: str, spans: list) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, end = [], 0
    for a, kind, b in spans:
        if a >= end:
            out += [text[end:a], f"[{KINDS[kind].upper()}]"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``; every other column unchanged."""
    weights = learn_secrets(docs)

    clean = F.pandas_udf(lambda texts: texts.map(
        lambda t: None if t is None else redacted(t, all_spans(t, weights)[1])), "string")
    return docs.withColumn("text", clean("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document of a corpus folder."""
    return personal_spans(Tables(spark, folder)["documents"])
