"""Drawing documents that resemble a target text collection (importance resampling).

1. Words and runs of words are hashed into a fixed number of buckets. Bucket counts of the
   corpus and of the target give each bucket a gain: how much likelier it is in the target.
2. A document's weight is the sum of its buckets' gains. Adding seeded Gumbel noise and taking
   the highest scores draws documents without replacement in proportion to their weights.
3. The scores are written once. The cutoff is found by bisection: each step is one job that
   counts the documents at or above a few thresholds, first over the score, then over the
   document ids tied at it. No job sorts the corpus; only drawn rows are range-partitioned,
   for their ranks.

The driver and every task hold one number per bucket, whatever the corpus size.

Defined results: a null text has no words and weight 0; rows without a ``doc_id`` have no
score, are never drawn and do not count towards the share, though their words count; of rows
equal in score and ``doc_id`` at the cutoff, as many are drawn as are missing; an empty table
gives an empty result; an empty target gives every document its noise and the corpus's own
rarity. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.saved import saved
from bookingflow.session import Tables

BUCKETS = 10_000
#: Longest run of words that is a feature.
LONGEST = 1
SEED = 2024
PERCENT = 10
LEAST_WORDS = 20
#: Thresholds that one counting job tries.
THRESHOLDS = 15

#: Letters A-Z in lower case, other ASCII characters than letters and digits as spaces.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def feature_buckets(text: str | None, buckets: int = BUCKETS, longest: int = LONGEST) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words, repeats included, and the number of words."""
    words = plain_words(text)
    features = list(words)
    for n in range(2, longest + 1):
        features += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return np.fromiter(map(crc32, features), np.int64, len(features)) % buckets, len(words)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one row per bucket at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text, buckets, longest)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares of the target and of the corpus, rounded down."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([floor(1000 * log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def scored_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``n_words``, ``weight`` and ``score`` of every document row."""
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                found, n_words = feature_buckets(text, len(gains), longest)
                out.append((len(found), n_words, int(gains[found].sum())))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["n_features", "n_words", "weight"])], axis=1)

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        weigh, "doc_id long, n_features long, n_words long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(even))).cast("long")
    return weighed.withColumn("score", F.col("weight") + noise)


def nth_highest(rows: DataFrame, column: str, wanted: int) -> int:
    """The highest whole number that at least ``wanted`` values of ``column`` reach. Each round counts, in one
    job over the rows still in question, how many reach evenly spaced thresholds, and keeps one gap."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0  # rows beyond ``high``
    while low < high:
        step = max(1, (high - low) // (THRESHOLDS + 1))
        tried = [t for t in range(low + step, high + 1, step)][:THRESHOLDS + 1]
        counts = rows.where(F.col(column).between(low, high)).agg(
            *[F.count(F.when(F.col(column) >= t, True)).alias(f"t{i}") for i, t in enumerate(tried)]).first()
        reached = [t for t, n in zip(tried, counts) if above + n >= wanted]
        missed = [(t, n) for t, n in zip(tried, counts) if above + n < wanted]
        if missed:
            high, above = missed[0][0] - 1, above + missed[0][1]
        if reached:
            low = reached[-1]
    return low


def _ranked(drawn: DataFrame, wanted: int) -> DataFrame:
    """The rows with ``rank`` 1, 2, ... by falling score, then rising id; null beyond ``wanted``. Tasks number
    their own stretch of the order from the count of the rows before it."""
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    runs = saved(drawn.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("mark", F.monotonically_increasing_id()), "draw-ranks")
    stretch = F.shiftright("mark", 33)
    runs = runs.select("*", stretch.alias("stretch"))
    # One row for each task of the range partitioning.
    sizes = {r["stretch"]: r["count"] for r in runs.groupBy("stretch").count().collect()}
    starts, before = [], 0
    for part in sorted(sizes):
        starts.append((part, before))
        before += sizes[part]
    table = drawn.sparkSession.createDataFrame(starts, "stretch long, start long")
    rank = F.col("start") + F.col("mark").bitwiseAND(F.lit(2**33 - 1)) + 1
    return (runs.join(F.broadcast(table), "stretch")
            .withColumn("rank", F.when(rank <= wanted, rank)).drop("stretch", "start", "mark"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              buckets: int = BUCKETS, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_features``, ``weight``, ``score``, and ``rank`` among the
    ``percent`` of documents with at least ``least_words`` words that are drawn (else null)."""
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = saved(scored_documents(docs, gains, longest, seed), "draw-scores")
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    open_ = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    eligible = scored.where(open_)
    wanted = percent * eligible.count() // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(columns)
    score = nth_highest(eligible, "score", wanted)
    tied = eligible.where(F.col("score") == score)
    missing = wanted - eligible.where(F.col("score") > score).count()
    # The smallest ids are wanted among the ties: the highest of the ids with their sign turned.
    last = -1 - nth_highest(tied.select((-1 - F.col("doc_id")).alias("turned")), "turned", missing)
    drawn = open_ & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last)))
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scored.where(drawn), wanted).select(columns).unionByName(rest.select(columns))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of a corpus folder's documents, drawn to resemble its benchmark texts."""
    tables = Tables(spark, folder)
    return resampled(tables["documents"], tables["benchmark"])
