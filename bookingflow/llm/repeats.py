"""Removing passages that an earlier document already holds, word for word.

Windows are found level by level. The first level looks at half the window length, and only
at anchors: of the half-length hashes inside each window, the least one, so equal windows
always share their anchor while few words carry one. Windows whose anchor another document
shares are then extended to twice that length and hashed whole; what repeats at that length
alone goes on to the next doubling, until the wanted length is reached or nothing is left.
Longer windows would remove no further word: every word of a longer repeat already lies in
repeated windows of the wanted length.

Only hashes travel between documents, and each is reduced to its smallest document where it
arises, so a passage that many documents share never gathers in one task. Copies of a whole
text are settled by one hash.

Defined results: null and short texts keep all their words; a repeat inside one document
stays; rows with the same ``doc_id`` are one document, which never removes its own words.
Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.saved import saved
from bookingflow.session import Tables

WIDTH = 50

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = ((a ^ (a >> np.uint64(31))) * _A + b) * _B
    return mixed ^ (mixed >> np.uint64(29))


def _over(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over every run of ``length`` values, by doubling; the last two halves may overlap."""
    have = 1
    while have < length and len(values):
        step = min(have, length - have)
        values = join(values[:len(values) - step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each window of ``length`` words."""
    return _over(hashes, length, _joined)


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` words the least hash of its half-length windows."""
    half = width // 2
    return _over(window_hashes(hashes, half), width - half + 1, np.minimum)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = split_words(text)
                joined = b" ".join(words)
                anchors = np.unique(window_anchors(word_hashes(words), width)).astype(np.int64)
                out.append((doc, len(words), xxhash.xxh3_128_digest(joined), hashlib.sha256(joined).hexdigest(), anchors))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "same", "sha256", "anchors"])

    return docs.mapInPandas(sign, "doc_id long, n_words long, same binary, sha256 string, anchors array<long>")


def _shared(rows: DataFrame, value: str) -> DataFrame:
    """The values that two or more documents hold, with the first of these."""
    return (rows.groupBy(value).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .where("first <> last").select(value, "first"))


def _windows(texts: DataFrame, marks: DataFrame, width: int) -> DataFrame:
    """Hash and start of every window whose anchor is among its document's ``marks``."""
    def find(batches):
        for batch in batches:
            found = []
            for doc, text, anchors in zip(batch["doc_id"], batch["text"], batch["marks"]):
                hashes = word_hashes(split_words(text))
                starts = np.flatnonzero(np.isin(window_anchors(hashes, width).astype(np.int64), anchors))
                found.append(pd.DataFrame({"hash": window_hashes(hashes, width)[starts].astype(np.int64),
                                           "doc_id": doc, "start": starts.astype(np.int32)}))
            if found:
                yield pd.concat(found)

    return texts.join(marks, "doc_id").select("doc_id", "text", "marks").mapInPandas(
        find, "hash long, doc_id long, start int")


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_words``, ``n_removed``, the sha256 of the kept words
    joined by spaces, and ``kept_text``, those words, where any were removed (else null)."""
    own = docs.select(F.col("doc_id").cast("long"), "text")
    signed = saved(_signed(own, width), "repeat-anchors")
    firsts = saved(signed.groupBy("same").agg(F.min("doc_id").alias("original")), "repeat-originals")
    originals = signed.join(firsts, (signed["same"] == firsts["same"]) & (signed["doc_id"] == firsts["original"]))
    anchors = originals.select("doc_id", F.explode("anchors").alias("anchor"))
    marks = (anchors.join(_shared(anchors, "anchor"), "anchor").groupBy("doc_id")
             .agg(F.collect_set("anchor").alias("marks")))
    marks = saved(marks, "repeat-marks")
    texts = saved(own.join(marks, "doc_id", "left_semi"), "repeat-texts")
    windows = saved(_windows(texts, marks, width), "repeat-windows")
    # Written first, so that the join reads plain shuffles and can split a window that very many documents share.
    shared = saved(_shared(windows, "hash"), "repeat-shared")
    covered = (windows.join(shared, "hash").where(F.col("doc_id") > F.col("first"))
               .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))

    def remove(batches):
        for batch in batches:
            out = []
            for doc, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"]):
                words = split_words(text)
                edges = np.zeros(len(words) + width + 1, np.int64)
                starts = starts[starts + width <= len(words)]
                edges[starts] += 1
                edges[starts + width] -= 1
                gone = np.cumsum(edges)[:len(words)] > 0
                joined = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
                out.append((doc, xxhash.xxh3_128_digest(b" ".join(words)), int(gone.sum()),
                            hashlib.sha256(joined).hexdigest(), joined.decode()))
            yield pd.DataFrame(out, columns=["doc_id", "same", "n_removed", "rest_sha256", "rest"])

    rest = (texts.join(covered, "doc_id").select("doc_id", "text", "starts")
            .mapInPandas(remove, "doc_id long, same binary, n_removed long, rest_sha256 string, rest string")
            .dropDuplicates(["doc_id", "same"]))
    copy = (F.col("doc_id") > F.col("original")) & (F.col("n_words") >= width)
    return (signed.drop("anchors").join(firsts, "same").join(rest, ["doc_id", "same"], "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("rest_sha256", "sha256")).alias("kept_sha256"),
        F.when(copy, F.lit("")).otherwise(F.col("rest")).alias("kept_text")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of a corpus folder an earlier one already holds, and what is kept."""
    return without_repeats(Tables(spark, folder)["documents"]).drop("kept_text")
