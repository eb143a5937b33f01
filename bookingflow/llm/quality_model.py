"""A learned quality score: histogram gradient-boosted trees over document statistics.

Every text is read once, for a few dozen numbers. The trees are fitted on at most SAMPLE
labelled rows, taken by hash, since so few statistics need no more; the fitted trees are
flattened into arrays, and tasks score whole batches by walking all rows down at once.

Defined results: a null text is an empty one and gets a score like any other; documents
without a label are scored but not learned from, and so are held-out ones; repeated rows are
scored alike; without any labels every score is 0.5.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.quality_rules import STOP_WORDS
from bookingflow.llm.saved import saved
from bookingflow.session import Tables

SAMPLE = 50_000
TREES, DEPTH, BINS, RATE = 40, 4, 64, 0.2
GOOD = 0.7

_STOP = frozenset(w.encode() for w in STOP_WORDS)
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!", b"?", b"#*$%&@^~",
            b"|<>{}[]\\/=_+", b"\"'()-", b"\n", b" \t\r", bytes(range(128, 256))]


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's length, characters, words and lines."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n, size = max(len(words), 1), max(len(raw), 1)
    characters = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    return [np.log1p(len(words)), (len(raw) - characters[32]) / n, *[characters[list(c)].sum() / size for c in _CLASSES],
            len(counts) / n, max(counts.values(), default=0) / n, pairs / n, sum(counts[w] for w in _STOP) / n,
            len(set(lines)) / max(len(lines), 1), np.log1p(len(words) / max(len(lines), 1)),
            max(map(len, words), default=0) / size]


class Trees:
    """Boosted trees of one depth, as arrays: the tested statistic and threshold of each inner node, in
    breadth-first order, and the value of each leaf."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.base = 0.0
        self.feature, self.threshold, self.value = [], [], []
        if not len(rows):
            return
        rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(rate / (1 - rate)))
        cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
        binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)])
        margin = np.full(len(rows), self.base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            margin += self._grow(binned, cuts, labels - p, p * (1 - p))

    def _grow(self, binned, cuts, slope, curve) -> np.ndarray:
        node, width = np.zeros(binned.shape[1], np.int64), binned.shape[0]
        feature, threshold = np.zeros(2**DEPTH - 1, np.int32), np.full(2**DEPTH - 1, np.inf)
        for level in range(DEPTH):
            nodes, first = 2**level, 2**level - 1
            best, cut = np.full(nodes, 1e-6), np.full(nodes, BINS)
            for f in range(width):
                at = node * BINS + binned[f]
                g, h = (np.bincount(at, w, nodes * BINS).reshape(nodes, BINS) for w in (slope, curve))
                gl, hl = g.cumsum(axis=1), h.cumsum(axis=1)
                g, h = gl[:, -1:], hl[:, -1:]
                gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                gain[(hl < 1) | (h - hl < 1)] = 0
                k = gain.argmax(axis=1)
                better = gain[np.arange(nodes), k] > best
                best[better], cut[better] = gain[np.arange(nodes), k][better], k[better]
                feature[first:first + nodes][better] = f
            for i in np.flatnonzero(cut < BINS):
                threshold[first + i] = cuts[feature[first + i]][cut[i]]
            node = 2 * node + (binned[feature[first + node], np.arange(len(node))] > cut[node])
        g, h = np.bincount(node, slope, 2**DEPTH), np.bincount(node, curve, 2**DEPTH)
        value = RATE * g / (h + 1)
        self.feature.append(feature), self.threshold.append(threshold), self.value.append(value)
        return value[node]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of a good document for each row."""
        margin, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            margin += value[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-margin))


def document_statistics(docs: DataFrame) -> DataFrame:
    def measure(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [statistics(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(measure, f"doc_id {dict(docs.dtypes)['doc_id']}, statistics array<double>")


def held_out() -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row per document row: ``doc_id``, ``held_out``, ``score`` and ``predicted``. ``labels`` has
    ``doc_id`` and ``quality``, 1 for good and 0 for bad."""
    measured = saved(document_statistics(docs), "quality-statistics")
    known = labels.where("quality is not null").select("doc_id", "quality")
    rows = (measured.where(~held_out()).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
            .limit(sample).select("statistics", "quality").collect())
    trees = Trees(np.array([r["statistics"] for r in rows]), np.array([r["quality"] for r in rows], float))

    def score(batches):
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": trees.score(np.stack(batch["statistics"]))})

    scored = measured.mapInPandas(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document of a corpus folder, learned from its labels."""
    tables = Tables(spark, folder)
    return score_quality(tables["documents"], tables["labels"])
